"""Columns of embedding vectors as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """True for a vector that is neither null nor holds a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int, dims: int) -> np.ndarray:
    """One row of ``floor(scale * component)`` for each vector; components that a shorter one lacks count as 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= 2.0**62:
        raise OverflowError(f"components must lie below 2**62 / {scale}")
    if (lengths == dims).all():
        return values.astype(np.int64).reshape(len(vectors), dims)
    out = np.zeros((len(vectors), dims), np.int64)
    starts = np.cumsum(lengths) - lengths
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(values)) - np.repeat(starts, lengths)] = values
    return out
