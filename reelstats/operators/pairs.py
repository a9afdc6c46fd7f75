"""Sums over common rows for every pair of columns of a sparse matrix.

Item-to-item figures (co-rated movies, co-applied tags) add one term per
row that holds both items. A row with d items contributes d*(d-1)/2
terms, so a bulk importer or a heavily tagged movie would make one join key
quadratic in its size. Rows of more than ``block`` items are therefore split:
their items are hashed into ``ceil(d / block)`` blocks and every block pair
becomes its own join key, so no key ever holds more than ``block**2`` item
pairs and the work of a hot row spreads over many tasks. Pair terms are
summed in the joining task before anything is shuffled, and the number of
joining tasks follows the number of pair terms, which the row degrees give
before any pair is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_sums(entries: DataFrame, row: str, col: str, value: str | None = None,
              block: int = 256, pairs_per_task: int = 2_000_000) -> DataFrame:
    """For every pair of columns ``a < b`` sharing at least one row:
    ``n`` rows in common, ``dot`` = sum of ``v_a * v_b``, ``sq_a`` and ``sq_b`` =
    sums of squares over the common rows. ``entries`` holds at most one entry
    per (row, col); without ``value`` every entry counts as 1.
    """
    v = F.col(value) if value else F.lit(1.0)
    base = entries.select(F.col(row).alias("r"), F.col(col).alias("c"), v.cast("double").alias("v"))
    degree = base.groupBy("r").agg(F.count(F.lit(1)).alias("d"))
    sized = base.join(degree, "r").withColumn(
        "nb", F.greatest(F.lit(1), F.ceil(F.col("d") / block)).cast("int")
    )
    sized = sized.withColumn("blk", F.pmod(F.xxhash64("c"), F.col("nb")).cast("int"))
    # The number of pair terms is known from the degrees before any pair is
    # built; spread the join over enough tasks to keep each one's share bounded.
    terms = (degree.agg(F.sum(F.col("d") * F.col("d"))).first()[0] or 0) // 2
    spark = entries.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(terms) // pairs_per_task))
    # Block pairs are visited once (bi <= bj): an item in block x joins as the
    # left side of keys (x, x..nb-1) and as the right side of keys (0..x, x).
    later_blocks = F.explode(F.sequence(F.col("blk"), F.col("nb") - 1))
    earlier_blocks = F.explode(F.sequence(F.lit(0), F.col("blk")))
    left = sized.select("r", F.col("c").alias("x"), F.col("v").alias("vx"),
                        F.col("blk").alias("bi"), later_blocks.alias("bj"))
    right = sized.select("r", F.col("c").alias("y"), F.col("v").alias("vy"),
                         earlier_blocks.alias("bi"), F.col("blk").alias("bj"))
    left = left.repartition(tasks, "r", "bi", "bj")
    right = right.repartition(tasks, "r", "bi", "bj")
    joined = left.join(right, ["r", "bi", "bj"]).where(
        (F.col("bi") < F.col("bj")) | (F.col("x") < F.col("y"))
    )
    swap = F.col("x") > F.col("y")
    joined = joined.select(
        F.when(swap, F.col("y")).otherwise(F.col("x")).alias("a"),
        F.when(swap, F.col("x")).otherwise(F.col("y")).alias("b"),
        F.when(swap, F.col("vy")).otherwise(F.col("vx")).alias("va"),
        F.when(swap, F.col("vx")).otherwise(F.col("vy")).alias("vb"),
    )
    return joined.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("va") * F.col("vb")).alias("dot"),
        F.sum(F.col("va") * F.col("va")).alias("sq_a"),
        F.sum(F.col("vb") * F.col("vb")).alias("sq_b"),
    )
