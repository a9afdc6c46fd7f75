"""CSV drops, topic folders and publishing round trips."""

from __future__ import annotations

import json
import os
from reelstats.plans.typed import type_text_rows
from reelstats.schemas import MOVIES
from reelstats.sources.csv_drop import read_csv_drop, write_csv_report
from reelstats.sources.topics import TopicSource, _kafka_offsets


def test_csv_drop_reads_quoted_cells_as_strings(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    # Made-up catalog rows with quoted commas, doubled quotes and a bad id.
    with open(path, "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n')
        f.write('1,"Heat, Part ""Two"" (1995)",Action|Crime\n')
        f.write(' 2 ,Café (2001),\n')
        f.write('abc,Broken,Drama\n')
    df = read_csv_drop(spark, path, MOVIES.fields)
    assert [f.dataType.simpleString() for f in df.schema] == ["string"] * 3
    typed = type_text_rows(df, MOVIES).orderBy("movieId").collect()
    assert [tuple(r) for r in typed] == [(1, 'Heat, Part "Two" (1995)', "Action|Crime"), (2, "Café (2001)", None)]


def test_csv_report_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 'A, "b"', 3.5), (2, None, 4.0)], "movieId int, title string, avg_rating double")
    write_csv_report(df, f"{scratch}/out")
    write_csv_report(df.limit(1), f"{scratch}/out")
    files = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.schema(df.schema).option("header", "true").option("escape", '"').csv(f"{scratch}/out")
    assert [tuple(r) for r in back.collect()] == [(1, 'A, "b"', 3.5)]


def test_topic_offset_window(spark, scratch):
    from reelstats.schemas import MESSAGE_SCHEMA

    data = [(None, b"{}", "t", p, o, None, 0) for p in (0, 1) for o in range(5)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(f"{scratch}/t")
    topic = TopicSource.parquet(f"{scratch}/t", "t")
    part = topic.read(spark, starting={0: 1}, ending={0: 3, 1: 0})
    assert sorted((r["partition"], r["offset"]) for r in part.collect()) == [(0, 2), (0, 3), (1, 0)]


def test_kafka_offsets_option_text():
    assert _kafka_offsets("t", None, "earliest") == "earliest"
    assert json.loads(_kafka_offsets("t", {0: 4, 3: 9}, "latest")) == {"t": {"0": 5, "3": 10}}


def test_many_partition_bounds_use_a_join(spark, scratch):
    from reelstats.schemas import MESSAGE_SCHEMA

    data = [(None, b"{}", "t", p, o, None, 0) for p in range(100) for o in range(3)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(f"{scratch}/t")
    topic = TopicSource.parquet(f"{scratch}/t", "t")
    starting = {p: 0 for p in range(100)}
    ending = {p: 1 for p in range(99)}
    got = topic.read(spark, starting=starting, ending=ending)
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == [(p, 1) for p in range(99)]
    assert topic.read(spark, starting=starting).count() == 200
