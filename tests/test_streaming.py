"""Streams over a topic split into files: restarts, replays and the final results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import rows
from reelstats.sources.topics import TopicSource


def _split_topic(spark, source: str, target: str, parts: int):
    """Copy a topic into ``parts`` files by offset range, so a stream sees several batches."""
    raw = spark.read.parquet(source)
    bounds = raw.agg(F.max("offset")).first()[0] + 1
    step = bounds // parts + 1
    for i in range(parts):
        raw.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step)).coalesce(1).write.parquet(
            f"{target}/part={i}"
        )
    return [f"{target}/part={i}" for i in range(parts)]


@pytest.fixture()
def split_ratings(spark, sf0001, scratch):
    folder = f"{scratch}/ratings_parts"
    _split_topic(spark, f"{sf0001}/rating_messages.parquet", folder, 3)
    return folder


def _stream_dir(scratch, parts):
    """A topic folder that receives the given part folders one call at a time."""
    import shutil

    live = f"{scratch}/live"

    def publish(i):
        shutil.copytree(parts[i], f"{live}/p{i}")
    return live, publish


def test_hourly_windows_close_and_drop_late_rows(spark, scratch):
    import json

    from reelstats.schemas import MESSAGE_SCHEMA
    from reelstats.streaming.windows import start_hourly_counts

    def message(offset, ts):
        # Made-up rating payloads at chosen payload times.
        value = json.dumps({"userId": "1", "movieId": "1", "rating": "4", "timestamp": str(ts)}).encode()
        return (b"1", value, "t", 0, offset, None, 0)

    base = 1_600_000_000 - 1_600_000_000 % 3600
    # The watermark moves between micro-batches: the first batch carries a row
    # five hours ahead, so the row sent afterwards for the first hour is too late.
    first = [message(i, base + 60 * i) for i in range(10)] + [message(50, base + 5 * 3600)]
    later = [message(101, base + 30)]
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/a")
    topic = TopicSource.parquet(f"{scratch}/topic/*/*.parquet")
    start_hourly_counts(spark, topic, f"{scratch}/out", f"{scratch}/ck", delay="1 hour").awaitTermination()
    spark.createDataFrame(later, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/b")
    start_hourly_counts(spark, topic, f"{scratch}/out", f"{scratch}/ck", delay="1 hour").awaitTermination()
    out = {r["window_start"].timestamp(): r["rating_count"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert out.get(float(base)) == 10
