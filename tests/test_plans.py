"""Physical plan shapes the jobs rely on to scale, and report roll-up properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.jobs.common import typed_ratings
from reelstats.operators.ranking import top_k_per_group


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_top_k_limits_before_the_shuffle(spark, sf0001):
    ratings = typed_ratings(spark, sf0001)
    plan = _plan(top_k_per_group(ratings, ["movieId"], 3, [F.col("rating").desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_positions_number_rows_in_order(spark):
    from reelstats.operators.ranking import positions

    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), (F.col("id") % 3).alias("g"))
        got = positions(df, [F.col("g").desc(), F.col("k").asc()], "p").orderBy("p").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(((r["g"], r["k"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [r["p"] for r in got] == list(range(1, 501))
    assert [(r["g"], r["k"]) for r in got] == expected
