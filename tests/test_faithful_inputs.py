"""Odd inputs that must neither be let through, altered nor stop a job. All messages are made up."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.operators.ranking import positions
from reelstats.plans.activity import late_ratings
from reelstats.plans.typed import parse_movies, rejected_messages
from reelstats.schemas import MESSAGE_SCHEMA, MOVIES
from reelstats.sources.csv_drop import read_csv_drop, write_csv_report
from reelstats.sources.topics import TopicSource, _kafka_offsets
from reelstats.streaming.dedup import read_passed, start_dedup
from reelstats.streaming.windows import start_hourly_counts

NOW = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)


def messages(spark, values, first=0, time=NOW):
    rows = [(b"1", v.encode(), "t", 0, first + i, time, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_text_that_is_not_one_json_object_is_rejected(spark):
    good = ['{"movieId":"1"}', ' {"movieId":1,"x":{"y":[1]}} \n']
    bad = ["{'movieId':'1'}", '{"movieId":"1"} junk', '{"movieId":"1"}{"movieId":"2"}', '{"movieId":"1"}]',
           '{"movieId":"1"},{"movieId":"2"}', '{"movieId":"1","title":"a\tb"}', "[]", "null", "5", ""]
    topic = messages(spark, good + bad)
    assert parse_movies(topic).count() == len(good)
    found = rejected_messages(topic, MOVIES).select("offset", "reason").collect()
    assert sorted(map(tuple, found)) == [(i + len(good), "not_object") for i in range(len(bad))]


def test_number_texts(spark):
    table = spark.createDataFrame([("5\n",), ("+Infinity",), ("-Infinity",), (" 5 ",)], "t string")
    rows = table.select(parse_integer(F.col("t")), parse_decimal(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (None, float("-inf")), (5, 5.0)]


def test_reports_keep_outer_spaces(spark, scratch):
    write_csv_report(spark.createDataFrame([(" funny ", 'a "b", c')], "tag string, title string"), f"{scratch}/csv")
    assert read_csv_drop(spark, f"{scratch}/csv", ("tag", "title")).first() == (" funny ", 'a "b", c')


def test_late_ratings_with_an_extreme_time(spark):
    rows = [(0, i, 1, 1, 4.0, t, NOW) for i, t in enumerate((-(2**63), 1_600_000_000, None, 2**63 - 1))]
    table = spark.createDataFrame(rows, "partition int, offset long, userId int, movieId int, rating double, timestamp long, record_time timestamp")
    assert {r.offset for r in late_ratings(table).collect()} == {0, 1}


def test_offset_bounds_reach_the_scan(spark, sf0001):
    topic = TopicSource.parquet(f"{sf0001}/rating_messages.parquet")
    part = topic.read(spark, starting={0: 10, 1: 20})
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(offset,10)" in plan.split("PushedFilters")[1]
    everything = topic.read(spark).where("partition > 1 OR (partition = 0 AND offset > 10) OR (partition = 1 AND offset > 20)")
    assert part.count() == everything.count()


def test_kafka_offsets_name_new_partitions():
    assert json.loads(_kafka_offsets("t", {0: 4}, "earliest", 3)) == {"t": {"0": 5, "1": -2, "2": -2}}
    assert json.loads(_kafka_offsets("t", {0: 4}, "latest", 2)) == {"t": {"0": 5, "1": -1}}


def test_positions_are_gapless_with_other_columns(spark):
    table = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"), F.rand(1).alias("other"))
    found = positions(table, [F.asc("k")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (200_000, 1, 200_000)


def test_dedup_recovers_from_a_batch_stopped_before_it_wrote(spark, scratch):
    import os

    messages(spark, ["a", "b", "a"]).write.parquet(f"{scratch}/topic/1")
    os.makedirs(f"{scratch}/out/batch=0")
    for _ in range(2):
        start_dedup(spark, TopicSource.parquet(f"{scratch}/topic/*/*.parquet"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        messages(spark, ["b", "c"], 10).write.mode("overwrite").parquet(f"{scratch}/topic/2")
    assert sorted(bytes(r.value) for r in read_passed(spark, f"{scratch}/out").collect()) == [b"a", b"b", b"c"]


def test_a_future_time_does_not_close_windows(spark, scratch):
    def rating(time):
        return json.dumps({"userId": "1", "movieId": "1", "rating": "4", "timestamp": str(time)})

    hour = int(NOW.timestamp())
    topic = TopicSource.parquet(f"{scratch}/topic/*/*.parquet")
    for i, times in enumerate(([hour - 60, 4_000_000_000], [hour - 50, hour - 40], [hour + 9 * 3600])):
        messages(spark, map(rating, times), 10 * i, NOW + dt.timedelta(hours=9 * (i == 2))).coalesce(1).write.parquet(f"{scratch}/topic/{i}")
        start_hourly_counts(spark, topic, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert [r.rating_count for r in spark.read.parquet(f"{scratch}/out").collect()] == [3]
