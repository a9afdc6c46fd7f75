"""Generated tables are seeded, partition-independent and shaped like the exports."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from reelstats.plans import synthetic
from reelstats.plans.typed import type_text_rows
from reelstats.schemas import MOVIES, RATINGS, TAGS

GENRE_POOL, TAG_POOL = ("Drama", "Comedy|War"), ("slow", "bright", "long")


def test_tables_do_not_depend_on_partitioning(spark):
    a = synthetic.generate_ratings(spark, n=500, seed=3).collect()
    b = synthetic.generate_ratings(spark, n=500, seed=3).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(synthetic.generate_ratings(spark, n=500, seed=4).collect())


def test_values_stay_in_their_ranges(spark):
    movies = type_text_rows(synthetic.generate_movies(spark, GENRE_POOL, 100), MOVIES)
    ratings = type_text_rows(synthetic.generate_ratings(spark, 2000), RATINGS)
    tags = type_text_rows(synthetic.generate_tags(spark, TAG_POOL, 300), TAGS)
    assert movies.count() == 100 and ratings.count() == 2000 and tags.count() == 300
    r = ratings.agg(F.min("userId"), F.max("userId"), F.min("movieId"), F.max("movieId"),
                    F.min("rating"), F.max("rating"), F.countDistinct("rating"),
                    F.min("timestamp"), F.max("timestamp")).first()
    assert (r[0], r[1], r[2], r[3]) == (1, 50, 1, 100)
    assert (r[4], r[5], r[6]) == (0.5, 5.0, 10)
    assert synthetic.FIRST_SECOND <= r[7] and r[8] <= synthetic.LAST_SECOND
    assert {x["tag"] for x in tags.select("tag").distinct().collect()} <= set(TAG_POOL)
    assert {x["genres"] for x in movies.select("genres").distinct().collect()} <= set(GENRE_POOL)
    texts = {x["rating"] for x in synthetic.generate_ratings(spark, 2000).select("rating").distinct().collect()}
    assert "4" in texts and "4.5" in texts and "4.0" not in texts


def test_draw_matches_reference_sql(spark):
    got = spark.range(5).select(synthetic.seeded_draw(42, "userId", F.col("id")).alias("d")).collect()
    for i, row in enumerate(got):
        sql = synthetic.SEEDED_DRAW_SQL.format(seed=42, column="userId", row_id=i)
        assert duckdb.sql(sql).fetchall()[0][0] == row["d"]


def test_written_csv_reads_back(spark, scratch):
    from reelstats.sources.csv_drop import read_csv_drop

    synthetic.write_generated(synthetic.generate_tags(spark, TAG_POOL, 50).coalesce(1), f"{scratch}/tags")
    back = read_csv_drop(spark, f"{scratch}/tags", TAGS.fields)
    assert sorted(back.collect()) == sorted(synthetic.generate_tags(spark, TAG_POOL, 50).collect())
