"""Topics read as bounded batches or as streams, and written as keyed messages.

A topic is either a Kafka topic (needs the ``spark-sql-kafka-0-10`` package
for the session's Spark version) or a folder of Parquet files with the Kafka
source's columns. The Parquet form lets every job run where no broker is
reachable; it stores messages exactly as the Kafka source presents them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.schemas import MESSAGE_SCHEMA
from reelstats.sources.snapshots import path_exists


@dataclass(frozen=True)
class TopicSource:
    """One topic: ``kind`` is ``"kafka"`` or ``"parquet"``.

    For Kafka, ``location`` is the bootstrap server list and ``topic`` the
    topic name; ``options`` pass through (security settings and the like).
    For Parquet, ``location`` is a file, a folder or a glob of message files.
    """

    kind: str
    location: str
    topic: str = ""
    options: dict = field(default_factory=dict)
    min_partitions: int | None = None
    partitions: int | None = None

    @staticmethod
    def kafka(servers: str, topic: str, partitions: int | None = None, **options: str) -> "TopicSource":
        """``partitions`` is the topic's partition count, needed to resume from committed offsets."""
        return TopicSource("kafka", servers, topic, dict(options), partitions=partitions)

    @staticmethod
    def parquet(path: str, topic: str = "", min_partitions: int | None = None) -> "TopicSource":
        return TopicSource("parquet", path, topic, min_partitions=min_partitions)

    # -- batch -------------------------------------------------------------

    def read(
        self,
        spark: SparkSession,
        starting: dict[int, int] | None = None,
        ending: dict[int, int] | None = None,
    ) -> DataFrame:
        """The whole topic, or the offsets in ``(starting, ending]`` per partition.

        ``starting`` maps a partition to the last offset already processed;
        ``ending`` to the last offset to include. Missing offsets (compacted
        or expired) are skipped rather than failing the job.

        ``min_partitions``, where given, spreads the batch over that many
        tasks: Kafka splits its offset ranges, a Parquet topic is dealt anew.
        """
        if self.kind == "kafka":
            reader = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", self.topic)
                .option("failOnDataLoss", "false")
                .option("startingOffsets", _kafka_offsets(self.topic, starting, "earliest", self.partitions))
                .option("endingOffsets", _kafka_offsets(self.topic, ending, "latest", self.partitions))
            )
            if self.min_partitions:
                reader = reader.option("minPartitions", str(self.min_partitions))
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load()
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.location)
        cond = _offset_window(starting, ending)
        df = df if cond is None else df.where(cond)
        if self.min_partitions:
            df = df.repartition(self.min_partitions)
        return df

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Highest offset per partition at this moment: the bound of one snapshot."""
        return (
            self.read(spark)
            .groupBy("partition")
            .agg(F.max("offset").alias("offset"))
        )

    # -- stream ------------------------------------------------------------

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        """The topic as an unbounded stream from the earliest offset."""
        if self.kind == "kafka":
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false")
            )
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load()
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(_stream_path(self.location))

    def next_offset(self, spark: SparkSession) -> int:
        """An offset above all in a Parquet topic; 0 where nothing is there yet."""
        if not path_exists(spark, self.location):
            return 0
        top = spark.read.schema(MESSAGE_SCHEMA).parquet(self.location).agg(F.max("offset")).first()[0]
        return 0 if top is None else top + 1

    # -- sink --------------------------------------------------------------

    def append(self, messages: DataFrame, partitions: int | None = None) -> None:
        """Append ``key``/``value`` messages (string or binary) to the topic.

        For the Parquet form each message also gets a partition number fixed
        by its key (``crc32(key) % partitions``), an offset above every offset
        already in the topic (increasing, with gaps), and the write time as
        record time.
        """
        if self.kind == "kafka":
            writer = (
                messages.select("key", "value")
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("topic", self.topic)
            )
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.save()
            return
        n = partitions or 1
        # Offsets continue above everything already in the topic, so
        # (topic, partition, offset) keeps identifying one message across appends.
        base = self.next_offset(messages.sparkSession)
        key = F.col("key").cast("binary")
        out = messages.select(
            key.alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            F.when(key.isNull(), F.lit(0))
            .otherwise(F.pmod(F.crc32(key), F.lit(n)))
            .cast("int")
            .alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        out.write.mode("append").parquet(self.location)


def _kafka_offsets(topic: str, offsets: dict[int, int] | None, default: str, partitions: int | None = None) -> str:
    """Offsets as the Kafka source takes them, for every one of the topic's ``partitions``.

    The source wants all partitions named: those without a committed offset,
    being new or empty so far, begin at the earliest (-2) or end at the latest (-1).
    """
    if offsets is None:
        return default
    missing = {str(p): -2 if default == "earliest" else -1 for p in range(partitions or 0) if p not in offsets}
    return json.dumps({topic: {**{str(p): int(o) + 1 for p, o in offsets.items()}, **missing}})


def _offset_window(starting: dict[int, int] | None, ending: dict[int, int] | None) -> Column | None:
    """Plain comparisons, which Parquet checks against its statistics before reading a row group.

    Partitions without a start are read from their beginning; with ``ending``
    given, those without an end are left out.
    """
    partition, offset = F.col("partition"), F.col("offset")
    conditions = []
    if starting:
        after = ~partition.isin(*starting)
        for p, o in starting.items():
            after = after | ((partition == p) & (offset > o))
        conditions.append(after)
    if ending is not None:
        upto = F.lit(False)
        for p, o in ending.items():
            upto = upto | ((partition == p) & (offset <= o))
        conditions.append(upto)
    return reduce(Column.__and__, conditions) if conditions else None


def _stream_path(location: str) -> str:
    """The file stream source needs a folder or a glob; turn a single file into a glob."""
    if location.endswith(".parquet") and not any(c in location for c in "*?["):
        return location[:-1] + "[t]"
    return location
