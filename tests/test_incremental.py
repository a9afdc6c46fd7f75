"""Repeated batch loads resume from committed offsets; stopped runs leave nothing behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import rows
from reelstats.jobs.incremental import load_increment, read_loaded
from reelstats.plans.typed import parse_ratings
from reelstats.sources.topics import TopicSource


def test_runs_append_new_messages_once(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/rating_messages.parquet")
    cut = raw.agg(F.percentile_approx("offset", 0.5)).first()[0]
    raw.where(F.col("offset") <= cut).write.parquet(f"{scratch}/topic/a")
    topic = TopicSource.parquet(f"{scratch}/topic/*/*.parquet")
    table = f"{scratch}/table"
    assert load_increment(spark, topic, table) == 0
    assert load_increment(spark, topic, table) == 0
    first = read_loaded(spark, table).count()

    raw.where(F.col("offset") > cut).write.parquet(f"{scratch}/topic/b")
    # A run that wrote its rows but stopped before committing its offsets.
    stopped = parse_ratings(raw.where(F.col("offset") > cut), {"partition": "partition", "offset": "offset"})
    stopped.limit(10).write.parquet(f"{table}/data/run=1")
    assert read_loaded(spark, table).count() == first
    assert load_increment(spark, topic, table) == 1

    got = read_loaded(spark, table)
    expected = parse_ratings(raw, {"partition": "partition", "offset": "offset"})
    assert got.count() == got.select("partition", "offset").distinct().count()
    assert rows(got.collect()) == rows(expected.select(got.columns).collect())
