"""Per-user time analyses, medians and samples against direct computations."""

from __future__ import annotations

import statistics

from table_checks import rows
from reelstats.operators.sessions import busiest_windows, sessions
from reelstats.plans import activity


def _events(spark, data):
    return spark.createDataFrame(data, "userId int, timestamp bigint")


def _sessions_by_hand(points, gap):
    out = {}
    for user in {u for u, _ in points}:
        ts = sorted(t for u, t in points if u == user)
        start = prev = ts[0]
        count = 0
        for t in ts:
            if t - prev > gap:
                out[(user, start)] = (prev, count)
                start, count = t, 0
            prev = t
            count += 1
        out[(user, start)] = (prev, count)
    return sorted((u, s, e, c) for (u, s), (e, c) in out.items())


def test_sessions_match_a_direct_scan(spark):
    day = 86_400
    data = [(1, 100), (1, 100), (1, 1900), (1, 3701), (1, day - 10), (1, day + 1000), (1, 5 * day),
            (2, 0), (2, 1800), (2, 3600), (2, 5401), (3, 7 * day + 1)]
    got = sessions(_events(spark, data), gap=1800, bucket=day).collect()
    assert rows(got) == rows(_sessions_by_hand(data, 1800))
    # Tiny buckets make every session cross bucket boundaries; the answer is the same.
    tiny = sessions(_events(spark, data), gap=1800, bucket=700).collect()
    assert rows(tiny) == rows(got)


def test_busiest_window_matches_a_direct_scan(spark):
    data = [(7, t) for t in range(0, 3600 * 3, 30)] + [(7, 5000)] * 3 + [(8, 10), (8, 3609), (8, 3610)]
    got = {r["userId"]: (r["max_count"], r["window_start"]) for r in busiest_windows(_events(spark, data), 3600).collect()}
    for user in (7, 8):
        ts = sorted(t for u, t in data if u == user)
        best = max((sum(1 for x in ts if t <= x <= t + 3599), -t) for t in ts)
        assert got[user] == (best[0], -best[1])


def test_exact_median(spark):
    data = [(1, 1.0), (1, 5.0), (1, 3.0), (2, 2.0), (2, 4.0), (3, 4.5), (4, 1.0), (4, float("inf"))]
    df = spark.createDataFrame([(None, m, r, None) for m, r in data], "userId int, movieId int, rating double, timestamp bigint")
    got = {r["movieId"]: r["median_rating"] for r in activity.median_rating_per_movie(df).collect()}
    assert got[1] == 3.0 and got[2] == 3.0 and got[3] == 4.5 and got[4] == float("inf")
    assert got[2] == statistics.median([2.0, 4.0])


def test_stratified_sample_takes_min_k_per_movie(spark, sf001):
    from reelstats.jobs.activity import stratified_sample_ratings
    from reelstats.jobs.common import typed_ratings

    sample = stratified_sample_ratings(spark, sf001, k=20, seed=3)
    sizes = {r["movieId"]: r["count"] for r in sample.groupBy("movieId").count().collect()}
    totals = {r["movieId"]: r["count"] for r in typed_ratings(spark, sf001).groupBy("movieId").count().collect()}
    assert sizes == {m: min(20, n) for m, n in totals.items()}
    assert sample.select("partition", "offset").distinct().count() == sample.count()


def test_bernoulli_sample_size_and_repeatability(spark, sf001):
    from reelstats.jobs.activity import sample_ratings
    from reelstats.jobs.common import typed_ratings

    n = typed_ratings(spark, sf001).count()
    a = sample_ratings(spark, sf001, fraction=0.1, seed=5)
    size = a.count()
    assert abs(size - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert rows(a.collect()) == rows(sample_ratings(spark, sf001, fraction=0.1, seed=5).repartition(3).collect())


def test_time_reports_accept_empty_input(spark):
    empty = spark.createDataFrame([], "userId int, movieId int, rating double, timestamp bigint")
    assert activity.trending_movies(empty).count() == 0
    assert activity.top_movies_damped(empty).count() == 0
    assert activity.user_sessions(empty).count() == 0
    assert activity.burst_raters(empty).count() == 0
