"""Catalog merges, genre splitting, release years and tag normal forms."""

from __future__ import annotations

import datetime as dt

from table_checks import rows
from reelstats.functions.text import normal_form, with_normal_tags
from reelstats.plans import catalog, tags


def _versions(spark, data):
    return spark.createDataFrame(
        data, "movieId int, title string, genres string, updated_at timestamp, offset long, partition int"
    )


def test_catalog_merge_is_order_free_and_idempotent(spark):
    t = dt.datetime(2021, 1, 1)
    later = dt.datetime(2022, 1, 1)
    a = _versions(spark, [(1, "Old", "Drama", t, 5, 0), (2, "Two", None, t, 1, 1)])
    b = _versions(spark, [(1, "New", "Drama|War", later, 2, 0), (1, "Tie", "x", later, 1, 2)])
    empty = _versions(spark, [])
    once = catalog.merge_catalog(empty, a.unionByName(b))
    split = catalog.merge_catalog(catalog.merge_catalog(empty, b), a)
    again = catalog.merge_catalog(split, b)
    for df in (once, split, again):
        assert rows(df.select("movieId", "title").collect()) == [(1, "New"), (2, "Two")]


def test_genres_split_trim_and_lower(spark):
    movies = spark.createDataFrame(
        [(1, "a", "Comedy|Drama"), (1, "b", "comedy | drama|"), (2, "c", None), (3, "d", "|Sci-Fi||")],
        "movieId int, title string, genres string",
    )
    assert rows(catalog.movie_genres(movies).collect()) == [(1, "comedy"), (1, "drama"), (3, "sci-fi")]


def test_release_years(spark):
    movies = spark.createDataFrame(
        [(1, " Heat (1995) "), (2, "Heat (1995) (restored)"), (3, "Heat (95)"), (4, None), (5, "(2001)")],
        "movieId int, title string",
    )
    got = {r["movieId"]: r["release_year"] for r in catalog.release_years(movies).collect()}
    assert got == {1: 1995, 2: None, 3: None, 4: None, 5: 2001}


def test_normal_form():
    # "Café" spelled with a combining accent, as some clients send it.
    assert normal_form("  Café   Noir ") == "café noir"
    assert normal_form("FUNNY") == "funny"
    assert normal_form("plot  holes") == "plot holes"
    assert normal_form(None) is None


def test_variants_group_spellings(spark):
    df = spark.createDataFrame(
        [(1, 1, "Funny", 0), (2, 1, "funny ", 0), (3, 2, "funny", 0), (4, 2, "sad", 0), (5, 3, "Café", 0), (6, 3, "café", 0)],
        "userId int, movieId int, tag string, timestamp bigint",
    )
    got = {r["normalized"]: (tuple(r["variants"]), r["tag_rows"]) for r in tags.tag_variants(df).collect()}
    assert got == {"funny": (("Funny", "funny", "funny "), 3), "café": (("Café", "café"), 2)}
    mapped = with_normal_tags(df).select("tag", "normalized").distinct().count()
    assert mapped == 6


def test_tag_profile_ties_go_to_smallest_text(spark):
    df = spark.createDataFrame(
        [(1, 1, "b", 0), (1, 1, "a", 0), (1, 1, "b", 0), (1, 1, "a", 0), (1, 2, "z", 0)],
        "userId int, movieId int, tag string, timestamp bigint",
    )
    got = rows(catalog.movie_tag_profile(df).collect())
    assert got == [(1, 4, 2, "a", 2), (2, 1, 1, "z", 1)]


def test_genre_monthly_trend_matches_reference(spark, sf001):
    from table_checks import assert_same
    from reelstats.jobs.catalog import genre_monthly_trend
    from reelstats.plans.catalog import GENRE_MONTHLY_TREND_SQL

    assert_same(genre_monthly_trend(spark, sf001), GENRE_MONTHLY_TREND_SQL, sf001)
