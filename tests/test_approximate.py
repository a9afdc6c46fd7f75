"""Sketch-based queries stay within their error allowances of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.jobs import activity as jobs
from reelstats.jobs.common import typed_ratings, typed_tags


def test_distinct_raters_within_allowance(spark, sf001):
    approx = {r["movieId"]: r["approx_users"] for r in jobs.approx_distinct_raters(spark, sf001).collect()}
    exact = {
        r["movieId"]: r["n"]
        for r in typed_ratings(spark, sf001).groupBy("movieId").agg(F.countDistinct("userId").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for movie, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[movie] - n) <= allowed


def test_median_rank_within_allowance(spark, sf001):
    got = {r["movieId"]: (r["approx_median"], r["rating_count"]) for r in jobs.approx_median_rating(spark, sf001).collect()}
    values = {}
    for r in typed_ratings(spark, sf001).select("movieId", "rating").collect():
        values.setdefault(r["movieId"], []).append(r["rating"])
    assert got.keys() == values.keys()
    for movie, ratings in values.items():
        median, n = got[movie]
        assert n == len(ratings) and median in ratings
        assert sum(v < median for v in ratings) <= 0.51 * n
        assert sum(v <= median for v in ratings) >= 0.49 * n


def test_top_tags_within_allowance(spark, sf001):
    got = jobs.approx_top_tags(spark, sf001).orderBy("rank").collect()
    tags = typed_tags(spark, sf001)
    n = tags.count()
    counts = {r["tag"]: r["count"] for r in tags.groupBy("tag").count().collect()}
    c20 = sorted(counts.values(), reverse=True)[19]
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["approx_count"] - counts[r["tag"]]) <= 0.001 * n
        assert counts[r["tag"]] >= c20 - 0.002 * n
    returned = {r["tag"] for r in got}
    assert all(t in returned for t, c in counts.items() if c > c20 + 0.002 * n)
