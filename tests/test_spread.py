"""Joins with the rows of a key dealt over several tasks."""

from __future__ import annotations

import pytest

from reelstats.jobs import catalog as catalog_jobs
from reelstats.operators.spread import join_spread
from reelstats.plans import activity
from table_checks import query_plan


def test_repeated_lookups_are_not_sent_whole_to_every_task(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "k int, v string")
    lookup = spark.createDataFrame([(1, 10), (2, 20)], "k int, w int")
    joined = join_spread(rows, lookup, ["k"], "left")
    assert sorted(map(tuple, joined.collect()), key=str) == [(1, "a", 10), (1, "b", 10), (2, "c", 20), (3, "d", None)]
    assert "Broadcast" not in query_plan(joined)


@pytest.mark.parametrize("job", [catalog_jobs.user_genre_profile])
def test_genres_meet_ratings_without_broadcast(spark, sf0001, job):
    joins = [line for line in query_plan(job(spark, sf0001)).splitlines() if "Join" in line and "_way" in line]
    assert joins and not any("Broadcast" in join for join in joins)


def test_short_rows_are_not_gathered_in_few_tasks(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "userId int, timestamp bigint")
    assert query_plan(activity.burst_raters(rows)).count("REPARTITION_BY_NUM") >= 2
