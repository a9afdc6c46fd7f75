"""Seeded pseudo-random numbers that depend only on row identity, not partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def seeded_uniform(seed: int, *identity: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the row's identity columns.

    Unlike ``rand(seed)``, the value does not change when the data is
    repartitioned, so samples are repeatable at any partition count.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *identity)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
