"""Column expressions for words, lines and shingles of texts, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\t-\\r]+"))


def indexes(count: Column) -> Column:
    """0 to ``count`` - 1; empty where ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` with each element combined with all before it, such as running sums or maxima.

    Each pass combines elements twice as far apart as the last, so that long
    arrays take a few passes and no array grows element by element.
    """
    def one_pass(so_far: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(so_far, lambda v, i: F.when(i >= back, combine(F.get(so_far, i - back), v)).otherwise(v))

    return F.aggregate(indexes(F.char_length(F.bin(F.size(values)))), values, one_pass)


def shingle_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words, in text order."""
    return F.transform(indexes(F.size(tokens) - (size - 1)), lambda i: F.xxhash64(*(tokens[i + k] for k in range(size))))
