"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.spread import join_spread
from reelstats.runtime import discard, materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every ``a`` to the smallest of them and ``a``: the larger ones, or the smaller."""
    near = _both_ways(links) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    if large:
        tied = near.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = near.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) for every linked node ``a`` but the smallest ``b`` of its component, for links (a, b).

    Each contraction halves distances to the smallest node or better, so that
    rounds grow with the logarithm of the longest chain. Every round is
    written to the shared folder; minima are taken before rows are shuffled.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        before, links = links, materialize(_star(_star(links, large=True), large=False), "links")
        discard(before)


def forest_roots(parents: DataFrame) -> DataFrame:
    """(a, b) with the root ``b`` above every child ``a``, for children and parents (a, b) where each ``a`` has one parent.

    Every round doubles how far a child sees.
    """
    roots = materialize(parents.select("a", "b", F.lit(True).alias("_moved")), "forest")
    while not roots.where("_moved").isEmpty():
        above = roots.select(F.col("a").alias("b"), F.col("b").alias("_above"))
        further = join_spread(roots.drop("_moved"), above, ["b"], "left", ways=4, broadcast=True)
        further = further.select("a", F.coalesce("_above", "b").alias("b"), F.col("_above").isNotNull().alias("_moved"))
        before, roots = roots, materialize(further, "forest")
        discard(before)
    return roots.drop("_moved")
