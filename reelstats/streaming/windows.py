"""Event-time windows over the ratings stream, closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.plans.activity import in_time_range
from reelstats.plans.typed import parse_ratings
from reelstats.sources.topics import TopicSource


CLOCK_TOLERANCE = 300  # seconds by which a payload time may lie after its message's publication


def hourly_rating_counts(ratings: DataFrame, delay: str = "2 hours", width: str = "1 hour") -> DataFrame:
    """Ratings per ``width`` window of payload time.

    The watermark trails the largest payload time seen by ``delay``; a window
    is emitted once the watermark passes its end, and ratings for windows
    already closed are dropped as too late.
    """
    timed = ratings.where(in_time_range()).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestamp"))
    )
    counted = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", width))
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "rating_count",
    )


def start_hourly_counts(spark: SparkSession, topic: TopicSource, out_path: str, checkpoint: str,
                        delay: str = "2 hours", available_now: bool = True,
                        max_per_trigger: int | None = None) -> StreamingQuery:
    """Append closed windows to Parquet files at ``out_path`` (exactly once, via the
    file sink's commit log)."""
    ratings = parse_ratings(topic.read_stream(spark, max_per_trigger), {"record_time": "timestamp"})
    # A wrong clock must not move the watermark past the ratings that follow.
    ahead = F.col("timestamp") > F.unix_seconds("record_time") + CLOCK_TOLERANCE
    ratings = ratings.where(~F.coalesce(ahead, F.lit(False)))
    counts = hourly_rating_counts(ratings, delay)
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
