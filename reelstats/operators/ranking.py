"""Global and per-group top-k with explicit tie-breakers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.runtime import materialize


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Sort and limit stay adjacent, so Spark plans a per-partition top-k
    followed by a merge of at most ``k`` rows per partition, never a full sort.
    """
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, k: int, order: Sequence[Column], rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_column``."""
    best = top_k(df, k, order)
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_column: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a huge group sends at most ``k`` rows per input
    partition to its task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(
        F.col(rank_column) <= k
    )


def positions(df: DataFrame, order: Sequence[Column], column: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (a total order) without one-task sorting.

    Rows are range-partitioned on the order, numbered within each range, and
    shifted by the row counts of the ranges before it (one small row per
    range). Everything stays in the JVM.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Written once: planned twice, the ranges could be cut at different rows.
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    numbered = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_n")).cast("long").alias(column)
    )
