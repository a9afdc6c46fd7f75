"""Typing rules for message payloads and CSV cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import rows
from reelstats.functions.payload import payload_fields
from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.plans.typed import parse_ratings, parse_tags, rejected_messages, type_text_rows
from reelstats.schemas import MESSAGE_SCHEMA, RATINGS, TAGS


def _messages(spark, values):
    data = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12), (" 12 ", 12), ("12.0", 12), ("12.9", 12), ("-12.9", -12), ("+7", 7),
        (".5", 0), ("-.5", 0), ("0012", 12), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("2147483648", None), ("12e0", None), ("abc", None), ("", None), ("12.", None), ("1,2", None),
        ("- 1", None), (None, None),
    ],
)
def test_integer_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_integer(F.col("t"))).first()[0]
    assert got == expected


def test_long_rule(spark):
    got = spark.createDataFrame([("9999999999.7",)], "t string").select(parse_integer(F.col("t"), 64)).first()[0]
    assert got == 9_999_999_999


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4", 4.0), ("4.5", 4.5), (" 3.5", 3.5), ("99", 99.0), ("-1", -1.0), ("1e2", 100.0), (".5", 0.5),
        ("4.", 4.0), ("Infinity", float("inf")), ("-infinity", float("-inf")), ("4,5", None),
        ("four", None), ("", None), ("4d", None), ("0x10", None), ("1.2.3", None), (".", None),
    ],
)
def test_decimal_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal(F.col("t"))).first()[0]
    assert got == expected


def test_nan_text_reads_nan(spark):
    got = spark.createDataFrame([("NaN",)], "t string").select(parse_decimal(F.col("t"))).first()[0]
    assert got != got


def test_rating_message_edge_cases(spark):
    # Made-up payloads, several deliberately malformed.
    values = [
        b'{"userId":"1","movieId":"2","rating":"4","timestamp":"9"}',
        b'{"userId":1,"movieId":2,"rating":4.5,"extra":true}',
        b'{"userId":"abc","movieId":" 2 ","rating":"99"}',
        b'{"movieId":"1.9","rating":"3"}',
        b'{"movieId":"2","rating":"NaN"}',
        b'{"movieId":"2","rating":""}',
        b'{"movieId":"2147483648","rating":"3"}',
        b'{"MOVIEID":"2","rating":"3"}',
        b'[{"movieId":"2","rating":"3"}]',
        b'{"movieId":"2","rating":',
        None,
        b"",
        b"null",
        b"{}",
    ]
    typed = parse_ratings(_messages(spark, values))
    assert rows(typed.collect(), ordered=True) == [
        (1, 2, 4.0, 9), (1, 2, 4.5, None), (None, 2, 99.0, None), (None, 1, 3.0, None),
    ]
    reasons = rejected_messages(_messages(spark, values), RATINGS).orderBy("offset")
    assert [r["reason"] for r in reasons.collect()] == [
        "bad_rating", "bad_rating", "bad_movieId", "bad_movieId", "not_object", "not_object",
        "no_value", "not_object", "not_object", "bad_movieId",
    ]


def test_invalid_utf8_is_replaced_not_dropped(spark):
    # Made-up payload with a stray byte inside the tag text.
    typed = parse_tags(_messages(spark, [b'{"movieId":"3","tag":"fu\xffny"}']))
    assert typed.first()["tag"] == "fu�ny"


def test_tags_keep_text_exactly(spark):
    values = [b'{"movieId":"1","tag":" Funny "}', b'{"movieId":"1","tag":""}', b'{"movieId":"1","tag":null}',
              b'{"movieId":"1"}']
    typed = parse_tags(_messages(spark, values))
    assert sorted(r["tag"] for r in typed.collect()) == ["", " Funny "]
    reasons = rejected_messages(_messages(spark, values), TAGS)
    assert sorted(r["reason"] for r in reasons.collect()) == ["no_tag", "no_tag"]


def test_one_json_parse_per_message(spark, sf0001):
    from reelstats.jobs.common import typed_ratings

    plan = typed_ratings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_csv_rows_follow_the_same_rules(spark):
    cells = spark.createDataFrame(
        [(" 5 ", "7.9", "4", "123.0"), ("x", "7", "4", "1"), ("1", "7", "NaN", "1"), (None, "8", "Infinity", None)],
        "userId string, movieId string, rating string, timestamp string",
    )
    assert rows(type_text_rows(cells, RATINGS).collect()) == rows(
        [(5, 7, 4.0, 123), (None, 7, 4.0, 1), (None, 8, float("inf"), None)]
    )


def test_only_one_whole_object_is_accepted(spark):
    # Made-up payloads, most of them deliberately malformed.
    good = ['{"movieId":"1"}', ' {"movieId":"1"} \n', '{"movieId":"1","x":{"y":"}"}}', '{"movieId":"1","x":"]}"}', '{"x":[{}],"movieId":"1"}']
    bad = [
        '{"movieId":"1"},"x":{"y":1}', '{"movieId":"1"}},{"payload":{"movieId":"2"}', '{"movieId":"1"}],[{"x":2}', '{"movieId":"1"} {"x":2}',
        '{"movieId":"1"}}', '{"movieId":"1"', '[{"movieId":"1"}]', '[{"movieId":"1"}', '{"movieId":"1"}x', '5 {"movieId":"1"}', "", "null",
    ]
    schema = T.StructType([T.StructField("movieId", T.StringType())])
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    found = {r.i: r.m for r in table.select("i", payload_fields(F.col("t"), schema)["movieId"].alias("m")).collect()}
    assert [found[i] for i in range(len(found))] == ["1"] * len(good) + [None] * len(bad)
