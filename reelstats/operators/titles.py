"""Attaching catalog titles to per-movie results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_titles(stats: DataFrame, movies: DataFrame, small: bool = False) -> DataFrame:
    """Left-join ``title`` by movieId from every catalog row.

    A movie without a catalog row keeps one row with a NULL title; one with
    j catalog rows (versions or copies) gets j rows. ``small=True`` marks
    ``stats`` as bounded by a constant (a top-k result), so the catalog is
    scanned once against a broadcast of those few rows.
    """
    catalog = movies.select("movieId", "title")
    if small:
        hits = catalog.join(F.broadcast(stats.select("movieId").distinct()), "movieId", "left_semi")
        return stats.join(hits, "movieId", "left")
    return stats.join(catalog, "movieId", "left")
