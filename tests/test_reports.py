"""Reports against reference SQL over the sample tables, and a hand-made edge case."""

from __future__ import annotations

import pytest

from table_checks import assert_same, rows
from reelstats.plans.typed import PARSE_MOVIES_SQL, PARSE_RATINGS_SQL, PARSE_TAGS_SQL
from reelstats.jobs.common import typed_movies, typed_ratings, typed_tags


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parsers_match_reference(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(typed_ratings(spark, d), PARSE_RATINGS_SQL, d)
    assert_same(typed_movies(spark, d), PARSE_MOVIES_SQL, d)
    assert_same(typed_tags(spark, d), PARSE_TAGS_SQL, d)


@pytest.fixture()
def edge_tables(spark):
    """Five made-up movies covering a repeated tag, ties, a threshold edge, a missing title and an unrated tag."""
    movies = spark.createDataFrame(
        [(1, "A", "x"), (2, "B", "x"), (3, "C", "x"), (5, "E", "x")],
        "movieId int, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, 1), (1, 1, 4.0, 1), (1, 1, 3.0, 1), (1, 2, 4.0, 1), (1, 2, 4.0, 1),
         (1, 3, 5.0, 1), (1, 4, 1.0, 1), (1, 4, 2.0, 1)],
        "userId int, movieId int, rating double, timestamp bigint",
    )
    tags = spark.createDataFrame(
        [(1, 1, "x", 1), (1, 1, "x", 1), (1, 2, "y", 1), (1, 3, "y", 1), (1, 3, "z", 1),
         (1, 4, "x", 1), (1, 5, "y", 1)],
        "userId int, movieId int, tag string, timestamp bigint",
    )
    return movies, ratings, tags
