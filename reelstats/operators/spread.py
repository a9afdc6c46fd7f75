"""Dealing rows over tasks, also for joins on keys of which one may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAYS = 16


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all ``spark.sql.shuffle.partitions`` tasks.

    Spark merges the tasks of a plain grouping by the size of their compressed
    files. Short rows take many times that room once a task holds them, so for
    these the tasks are kept apart.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_spread(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner", ways: int = WAYS,
                broadcast: bool = False) -> DataFrame:
    """``rows`` joined to ``lookup``, with the rows of every key dealt over ``ways`` tasks.

    ``lookup`` holds few rows a key and is repeated ``ways`` times. Unless
    ``broadcast`` allows it, it is never sent whole to every task: repeated
    and unpacked, a table that looks small by the size of its files may not
    fit into one process. A row's way follows from its values, so that a
    repeated task deals it alike.
    """
    way = F.pmod(F.xxhash64(*rows.columns), F.lit(ways)).cast("int")
    repeated = lookup.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    repeated = repeated if broadcast else repeated.hint("merge")
    return rows.withColumn("_way", way).join(repeated, [*keys, "_way"], how).drop("_way")
