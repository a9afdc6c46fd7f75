"""Comparing job results with reference SQL and with each other."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TOPIC_VIEWS = (
    "movie_messages", "rating_messages", "tag_messages", "movies_csv", "ratings_csv", "tags_csv",
)


def normalize(value):
    if isinstance(value, _dt.datetime) and value.tzinfo is not None:
        return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return str(value)
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows(records, ordered: bool = False):
    out = [tuple(normalize(v) for v in r) for r in records]
    return out if ordered else sorted(out, key=repr)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TOPIC_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False):
    got = rows(df.collect(), ordered)
    expected = rows(duck_rows(sql, tables_dir), ordered)
    assert len(got) == len(expected)
    assert got == expected


def query_plan(df) -> str:
    """The plan that Spark would run, as text."""
    return df._jdf.queryExecution().executedPlan().toString()
