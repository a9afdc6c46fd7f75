"""Figures worked out by hand for a few ratings, tags, movies and messages with copies, NULLs and ties."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from reelstats.plans import activity, catalog, tags
from reelstats.schemas import MOVIES, RATINGS, TAGS
from table_checks import rows

START = 1_600_000_000  # 2020-09-13
LATER = START + 20 * 86_400  # 2020-10-03


def same(df, expected):
    assert rows(df.collect()) == rows(expected)


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame([
        (1, 10, 4.0, START), (1, 10, 4.0, START), (1, 20, 2.0, LATER), (2, 10, 5.0, START + 10),
        (None, 10, 1.0, None), (2, 20, 7.0, -5),
    ], RATINGS.typed_schema)


@pytest.fixture(scope="module")
def tag_rows(spark):
    return spark.createDataFrame([
        (1, 10, "funny", 0), (1, 10, "funny", 0), (None, 30, "funny", 0), (2, 10, "", 0), (2, 10, "10/10", 0),
        (2, 10, "so sad " * 20, 0), (2, 10, "ha ha", 0), (2, 30, "aab" * 40 + "a", 0),
    ], TAGS.typed_schema)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(10, "Ten", "Drama|War"), (20, None, "drama"), (40, "Forty", "Western")], MOVIES.typed_schema)


def test_figures_by_user_and_movie(ratings):
    same(activity.user_rating_stats(ratings), [(1, 3, 10 / 3, 2, START, LATER), (2, 2, 6.0, 2, -5, START + 10)])
    same(activity.movie_rating_histogram(ratings), [(10, 4.0, 2), (10, 5.0, 1), (10, 1.0, 1), (20, 2.0, 1), (20, 7.0, 1)])
    same(activity.invalid_rating_values(ratings), [(7.0, 1)])
    same(activity.top_movies_damped(ratings), [(1, 10, 4, 3.5, 46 / 14), (2, 20, 1, 2.0, 34 / 11)])


def test_figures_over_time(ratings):
    same(activity.daily_rating_counts(ratings), [(dt.date(2020, 9, 13), 3, 13 / 3, 2), (dt.date(2020, 10, 3), 1, 2.0, 1)])
    same(activity.monthly_rating_trend(ratings), [("2020-09", 3, 13 / 3, 1), ("2020-10", 1, 2.0, 1)])
    same(activity.trending_movies(ratings), [(1, 10, 3, 0, 3), (2, 20, 1, 0, 1)])
    same(activity.rating_drift(ratings, split=START + 5, min_rows=1), [(10, 2, 4.0, 1, 5.0, 1.0)])
    same(activity.user_retention_cohorts(ratings), [("2020-09", 0, 2, 2, 1.0), ("2020-09", 1, 2, 1, 0.5)])


def test_latest_rating_of_a_pair(spark):
    early, late = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    meta = spark.createDataFrame([
        (0, 1, late, 1, 10, 3.0, START), (0, 2, early, 1, 10, 5.0, LATER), (0, 3, late, 1, 10, 2.0, LATER),
        (0, 4, late, 1, 20, 1.0, None), (0, 5, late, None, 20, 1.0, START),
    ], "partition int, offset long, record_time timestamp, userId int, movieId int, rating double, timestamp long")
    same(activity.latest_user_ratings(meta), [(1, 10, 2.0, LATER, 3), (1, 20, 1.0, None, 1)])


def test_agreement_with_other_raters(spark):
    given = {1: (1.0, 3.0, 5.0), 2: (2.0, 3.0, 4.0), 3: (4.0, 3.0, 2.0), 4: (3.0, 3.0, 3.0)}
    latest = [(user, movie, r) for user, all_ in given.items() for movie, r in enumerate(all_)]
    latest.append((1, 99, 5.0))  # nobody else rated movie 99
    found = activity.rater_agreement(spark.createDataFrame(latest, "userId int, movieId int, rating double"), min_movies=2)
    # The others' means: 3, 3, 3 for user 1; 8/3, 3, 10/3 for user 2; 2, 3, 4 for user 3; 7/3, 3, 11/3 for user 4.
    same(found, [(1, 3, None), (2, 3, 1.0), (3, 3, -1.0), (4, 3, None)])


def test_client_versions_share_a_month(spark):
    rated = spark.createDataFrame([("a-1", START), ("a-1", START), ("", START), (None, START), ("a-1", LATER), ("b", -1)], "client string, timestamp long")
    same(activity.client_version_adoption(rated), [("2020-09", "a-1", 2, 2 / 3), ("2020-09", "", 1, 1 / 3), ("2020-10", "a-1", 1, 1.0)])


def test_tag_figures(tag_rows):
    counts = {r["tag"]: tuple(r)[1:] for r in tags.tag_counts(tag_rows).collect()}
    assert counts["funny"] == (3, 2, 1) and counts[""] == (1, 1, 1) and len(counts) == 6
    same(tags.cleanup_candidates(tag_rows), [("", True, False, 1, 1), ("10/10", True, False, 1, 1), ("so sad " * 20, False, True, 1, 1)])


def test_catalog_figures(movies, ratings, tag_rows):
    same(catalog.orphan_ratings(ratings, movies.where("movieId <> 20")), [(20, 2)])
    same(catalog.untagged_rated_movies(ratings, tag_rows), [(20, 2)])
    same(catalog.movie_summary(movies, ratings, tag_rows), [
        (10, "Ten", "Drama|War", 4, 3.5, 6, "funny"), (20, None, "drama", 2, 4.5, 0, None), (40, "Forty", "Western", 0, None, 0, None),
    ])
    same(catalog.genre_monthly_trend(catalog.movie_genres(movies), ratings), [
        ("drama", "2020-09", 3, 13 / 3), ("war", "2020-09", 3, 13 / 3), ("drama", "2020-10", 1, 2.0),
    ])


def test_versions_and_their_spans(spark):
    day = [dt.datetime(2021, 1, 30) + dt.timedelta(days=d) for d in range(6)]
    typed = spark.createDataFrame([
        (1, "A", None, day[0], 0, 1), (1, "A", None, day[1], 0, 2), (1, "A", None, day[3], 0, 3), (1, "B", None, day[4], 0, 4),
        (1, "A", None, day[4], 1, 9), (1, "B", "x", day[5], 0, 5), (2, None, None, day[2], 0, 6),
    ], "movieId int, title string, genres string, record_time timestamp, partition int, offset long")
    same(catalog.version_history(typed), [(1, "A", None, day[0], day[5]), (1, "B", "x", day[5], None), (2, None, None, day[2], None)])


def test_catalog_differences(spark):
    exported = spark.createDataFrame([(1, "A", None), (2, "B", "x"), (2, "old", "x"), (3, "C", "x"), (3, "C", "x"), (4, "D", "x")], MOVIES.typed_schema)
    current = spark.createDataFrame([(1, "A", ""), (2, "B", "x"), (3, "C", "y"), (5, None, None)], MOVIES.typed_schema)
    same(catalog.catalog_differences(exported, current), [(3, "different"), (4, "missing_in_topic"), (5, "missing_in_export")])
