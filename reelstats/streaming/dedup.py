"""Dropping republished copies from a topic stream, however long ago the first copy came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.plans.audit import dedupe_messages
from reelstats.schemas import MESSAGE_SCHEMA
from reelstats.sources import snapshots
from reelstats.sources.topics import TopicSource
from reelstats.streaming.runner import run_batches


# What is written of a message, and the batch its folder is named for. Later batches read digests alone.
PASSED = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("digest", T.StringType()), T.StructField("batch", T.LongType())])


def message_digest() -> Column:
    """SHA-256 of key and value, with NULL apart from empty."""
    parts = [F.coalesce(F.hex(c), F.lit("-")) for c in ("key", "value")]
    return F.sha2(F.concat_ws(",", *parts), 256)


def write_new_messages(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Pass on the messages of this batch whose (key, value) was never passed on before.

    Within the batch the earliest copy wins (record time, then partition,
    then offset). Earlier output is the memory of what was seen: it lives in
    ``table_path`` next to the stream checkpoint and survives restarts. A
    replayed batch compares only against batches before it and overwrites
    its own folder, so it passes on exactly what it did the first time.
    """
    spark = batch.sparkSession
    firsts = dedupe_messages(batch).withColumn("digest", message_digest())
    if snapshots.path_exists(spark, table_path):
        # The schema is given: a batch that was stopped midway leaves a folder without files.
        seen = spark.read.schema(PASSED).parquet(table_path).where(F.col("batch") < batch_id).select("digest")
        firsts = firsts.join(seen, "digest", "left_anti")
    firsts.select(*MESSAGE_SCHEMA.fieldNames(), "digest").write.mode("overwrite").parquet(
        f"{table_path}/batch={batch_id}"
    )


def start_dedup(spark: SparkSession, topic: TopicSource, table_path: str, checkpoint: str,
                available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    stream = topic.read_stream(spark, max_per_trigger)
    return run_batches(stream, lambda df, bid: write_new_messages(df, bid, table_path), checkpoint,
                       available_now=available_now)


def read_passed(spark: SparkSession, table_path: str) -> DataFrame:
    if not snapshots.path_exists(spark, table_path):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(PASSED).parquet(table_path).select(*MESSAGE_SCHEMA.fieldNames())
