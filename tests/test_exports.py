"""Merged films and the data set for release."""

from __future__ import annotations

import csv
import glob
from reelstats.jobs.activity import latest_user_ratings
from reelstats.plans import films
from table_checks import rows


def test_one_film_under_several_ids(spark):
    years = spark.createDataFrame([
        (5, "Amélie (2001)", 2001), (3, "AMELIE  (2001) ", 2001), (9, "Amelie! (2001)", 2001), (4, "Amelie (2002)", 2002),
        (6, "Rocky Part 2 (1979)", 1979), (7, "Rocky Part II (1979)", 1979), (1, "Amelie", None), (2, None, None),
        (10, "... (1990)", 1990), (11, "!!! (1990)", 1990), (12, "千と千尋 (2001)", 2001), (13, "千と 千尋 (2001)", 2001),
    ], "movieId int, title string, release_year int")
    found = films.films(years)
    merged = {5: (3, 3), 3: (3, 3), 9: (3, 3), 12: (12, 2), 13: (12, 2)}
    assert rows(found.collect()) == rows((m, *merged.get(m, (m, 1))) for m in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13))

    ratings = spark.createDataFrame([(3, 4.0), (5, 1.0), (5, 1.0), (99, 5.0), (4, 3.0)], "movieId int, rating double")
    tags = spark.createDataFrame([(9, "sweet"), (99, "lost")], "movieId int, tag string")
    moved = films.under_films(ratings, found)
    assert rows(moved.collect()) == rows([(3, 4.0), (3, 1.0), (3, 1.0), (99, 5.0), (4, 3.0)])
    figures = {r["movieId"]: tuple(r)[1:] for r in films.film_figures(found, moved, films.under_films(tags, found)).collect()}
    assert len(figures) == 12
    assert figures[9] == figures[5] == figures[3] == (3, 3, 3, 2.0, 1)
    assert figures[4] == (4, 1, 1, 3.0, 0) and figures[2] == (2, 1, 0, None, 0)


def _csv_rows(folder):
    out = []
    for path in glob.glob(f"{folder}/*.csv"):
        with open(path, newline="", encoding="utf8") as f:
            out += list(csv.DictReader(f))
    return out
