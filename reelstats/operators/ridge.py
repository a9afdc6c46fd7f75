"""Additive effects of the labels that items carry, by ridge regression on a sparse table.

The effects w and the constant a minimise

    sum over items (y - a - sum of w over the item's labels)^2 + penalty * sum of w^2

by conjugate gradients. The table of items and labels is only ever joined
with one number per label or item; its square is never built. These
numbers are shuffled, not broadcast: over all steps they would add up to many
times their size in the one process that sends them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.spread import join_spread
from reelstats.runtime import discard, materialize


def label_effects(carried: DataFrame, items: DataFrame, item: str, label: str, value: str,
                  penalty: float = 10.0, tolerance: float = 1e-6, max_steps: int = 1000) -> DataFrame:
    """``(label, n, effect)`` for every label: the items that carry it and its effect.

    ``items`` holds every item once with its ``value``, ``carried`` each pair
    of an item and a label once. The penalty bounds the error from below the
    curvature, so that stopping at a remainder of ``penalty * tolerance``
    leaves every effect within ``tolerance`` of the minimiser.
    """
    items = materialize(items.select(F.col(item).alias("i"), F.col(value).cast("double").alias("y")), "items")
    size, mean = items.agg(F.count(F.lit(1)), F.avg("y")).first()
    pairs = materialize(carried.select(F.col(item).alias("i"), F.col(label).alias("l")).join(items.select("i").hint("merge"), "i", "left_semi"), "carried")
    n = F.col("n")
    # r is what the effects w still leave unexplained, p the direction of the next step.
    start = pairs.join(items.hint("merge"), "i").groupBy("l").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y") - F.lit(mean)).alias("r"))
    scale = n - n * n / F.lit(float(size or 1)) + penalty
    state = materialize(start.select("l", "n", scale.alias("d"), F.lit(0.0).alias("w"), "r", (F.col("r") / scale).alias("p")), "effects")
    written = state
    for _ in range(max_steps):
        left, weight, total = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / F.col("d")), F.sum(n * F.col("p"))).first()
        if math.sqrt(left or 0.0) <= penalty * tolerance:
            break
        sums = join_spread(pairs, state.select("l", "p"), ["l"]).groupBy("i").agg(F.sum("p").alias("q"))
        pulled = pairs.join(sums.hint("merge"), "i").groupBy("l").agg(F.sum("q").alias("q"))
        bent = F.col("q") - n * F.lit(total / size) + penalty * F.col("p")
        turned = materialize(state.join(pulled.hint("merge"), "l").select(*state.columns, bent.alias("a")), "effects")
        discard(written)
        written = turned
        step = weight / turned.agg(F.sum(F.col("p") * F.col("a"))).first()[0]
        moved = turned.select("l", "n", "d", (F.col("w") + step * F.col("p")).alias("w"), (F.col("r") - step * F.col("a")).alias("r"), "p")
        kept = moved.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0] / weight
        state = moved.withColumn("p", F.col("r") / F.col("d") + kept * F.col("p"))
    else:
        raise RuntimeError(f"effects did not settle within {max_steps} steps")
    discard(items, pairs)
    return state.select(F.col("l").alias(label), "n", F.col("w").alias("effect"))
