"""Resumable batch loading of the ratings topic into a typed table.

Layout under the table path::

    data/run=<n>/        typed rows appended by run n, with partition and offset
    offsets/version=<n>/ committed end offsets per partition after run n

A run reads the messages after the last committed offsets once (what is
published at that moment), writes the kept rows to ``data/run=<n>`` and
only then commits ``offsets/version=<n>``. The table is the union of runs whose offsets were
committed, so a run stopped at any point leaves no visible rows, and its
rerun (same ``n``) overwrites whatever it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.runtime import fresh_dir
from reelstats.sources import snapshots
from reelstats.sources.tables import TableFolder
from reelstats.sources.topics import TopicSource

OFFSETS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
LOADED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("userId", T.IntegerType()),
        T.StructField("movieId", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def committed_offsets(spark: SparkSession, table_path: str) -> dict[int, int]:
    """Last processed offset per partition (one small row per topic partition)."""
    rows = snapshots.read_snapshot(spark, f"{table_path}/offsets", OFFSETS).collect()
    return {r["partition"]: r["offset"] for r in rows}


def load_increment(spark: SparkSession, topic: TopicSource, table_path: str) -> int:
    """One run: append newly published ratings and commit their offsets.

    The messages after the committed offsets are read once, typed and
    written under the checkpoint root; that snapshot fixes the end of the
    run, so messages published meanwhile wait for the next run. Returns the
    number of the committed run (or the last one, when nothing new arrived).
    """
    from reelstats.plans.typed import keep_condition, typed_messages
    from reelstats.runtime import materialize
    from reelstats.schemas import RATINGS

    version = snapshots.latest_version(spark, f"{table_path}/offsets")
    start = committed_offsets(spark, table_path)
    batch = topic.read(spark, starting=start or None)
    flagged = typed_messages(batch, RATINGS, {"partition": "partition", "offset": "offset"})
    snapshot = materialize(flagged.withColumn("_kept", keep_condition(RATINGS)), "ratings_increment")
    ends = {r["partition"]: r["offset"] for r in
            snapshot.groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    if not ends and version is not None:
        return version
    run = 0 if version is None else version + 1
    kept = snapshot.where("_kept").select(*LOADED.fieldNames())
    kept.write.mode("overwrite").parquet(f"{table_path}/data/run={run}")
    merged = dict(start)
    merged.update(ends)
    snapshots.write_snapshot(
        spark.createDataFrame(sorted(merged.items()), OFFSETS).coalesce(1), f"{table_path}/offsets", run
    )
    return run


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed ratings table: rows of committed runs only."""
    runs = snapshots.complete_versions(spark, f"{table_path}/offsets")
    if not runs:
        return spark.createDataFrame([], LOADED)
    with_run = T.StructType(LOADED.fields + [T.StructField("run", T.IntegerType())])
    data = spark.read.schema(with_run).parquet(f"{table_path}/data")
    return data.where(F.col("run").isin(runs)).select(*LOADED.fieldNames())


def incremental_ratings_load(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Run one increment of the ratings load and return the loaded table."""
    path = table_path or fresh_dir(spark, "ratings_table")
    load_increment(spark, TableFolder(spark, tables_dir).topic("ratings"), path)
    return read_loaded(spark, path)
