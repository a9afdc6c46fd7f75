"""Typing raw messages and CSV rows into the movies, ratings and tags tables.

One rule set serves topics and CSV drops: ids are trimmed 32-bit integers
with any fraction truncated, times the same at 64 bits, ratings decimals
(Infinity and NaN included), texts are kept exactly as sent. A row needs a
movieId, ratings also a non-NaN rating, tags a tag. There are no range
checks and no de-duplication: every message or CSV row gives its own row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.functions.payload import is_json_object, payload_fields, payload_text
from reelstats.schemas import MOVIES, RATINGS, TAGS, TableSpec

# Message columns kept next to the typed fields when a job asks for them.
MESSAGE_META = {"partition": "partition", "offset": "offset", "record_time": "timestamp"}


def typed_value(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_integer(text, 32)
    if isinstance(dtype, T.LongType):
        return parse_integer(text, 64)
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(text)
    return text


def typed_struct(fields: Column, spec: TableSpec) -> Column:
    """The typed row as one struct built from a struct of string fields."""
    return F.struct(
        *[typed_value(fields[f], t).alias(f) for f, t in zip(spec.fields, spec.types)]
    )


def keep_condition(spec: TableSpec) -> Column:
    cond = F.lit(True)
    for f, t in zip(spec.fields, spec.types):
        if f in spec.required:
            c = F.col(f).isNotNull()
            if isinstance(t, T.DoubleType):
                c = c & ~F.isnan(F.col(f))
            cond = cond & c
    return cond


def _meta_columns(meta: Mapping[str, str]) -> list[Column]:
    return [F.col(src).alias(dst) for dst, src in meta.items()]


def parse_messages(
    raw: DataFrame,
    spec: TableSpec,
    meta: Mapping[str, str] | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Type a topic's messages, dropping those without the required fields.

    ``meta`` maps output names to message columns to carry along, for
    example :data:`MESSAGE_META`. The JSON payload is parsed once per
    message: the typed struct is expanded with ``inline`` so the keep filter
    cannot be pushed below it and re-evaluate the parse.
    """
    return typed_messages(raw, spec, meta, fields).where(keep_condition(spec))


def typed_messages(
    raw: DataFrame,
    spec: TableSpec,
    meta: Mapping[str, str] | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Every message with its typed fields, kept or not (see :func:`keep_condition`).

    ``fields`` limits the output to those payload fields (the required ones
    are always included): the JSON parser then materialises and types only
    what the caller uses.
    """
    meta = dict(meta or {})
    part = spec.subset(fields)
    staged = raw.select(
        *_meta_columns(meta),
        payload_fields(payload_text(F.col("value")), part.text_schema).alias("_fields"),
    )
    return staged.select(
        *meta.keys(), F.inline(F.array(typed_struct(F.col("_fields"), part)))
    )


def parse_movies(raw: DataFrame, meta: Mapping[str, str] | None = None,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Typed movies ``(movieId int, title string, genres string)`` from movie messages."""
    return parse_messages(raw, MOVIES, meta, fields)


def parse_ratings(raw: DataFrame, meta: Mapping[str, str] | None = None,
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Typed ratings ``(userId int, movieId int, rating double, timestamp bigint)``."""
    return parse_messages(raw, RATINGS, meta, fields)


def parse_tags(raw: DataFrame, meta: Mapping[str, str] | None = None,
               fields: Sequence[str] | None = None) -> DataFrame:
    """Typed tags ``(userId int, movieId int, tag string, timestamp bigint)``."""
    return parse_messages(raw, TAGS, meta, fields)


def type_text_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Type all-string rows (a CSV drop) by the same rules as message fields."""
    struct = F.struct(*[F.col(f).cast("string").alias(f) for f in spec.fields])
    typed = rows.select(F.inline(F.array(typed_struct(struct, spec))))
    return typed.where(keep_condition(spec))


def rejection_reason(spec: TableSpec) -> Column:
    """Why a message is dropped, or NULL when it is kept.

    Evaluated over a frame that has ``value``, ``_text`` (the payload text)
    and the typed fields. The first reason that applies wins.
    """
    reason = F.when(F.col("value").isNull(), F.lit("no_value")).when(
        ~is_json_object(F.col("_text")), F.lit("not_object")
    ).when(F.col("movieId").isNull(), F.lit("bad_movieId"))
    if spec is RATINGS:
        reason = reason.when(
            F.col("rating").isNull() | F.isnan(F.col("rating")), F.lit("bad_rating")
        )
    if spec is TAGS:
        reason = reason.when(F.col("tag").isNull(), F.lit("no_tag"))
    return reason


def rejected_messages(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages the parser drops, with the message columns and the first reason."""
    staged = raw.select(
        "key", "value", "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        payload_text(F.col("value")).alias("_text"),
    )
    needed = spec.subset(spec.required)
    staged = staged.select(
        "*", payload_fields(F.col("_text"), needed.text_schema).alias("_fields")
    )
    typed = staged.select(
        "key", "value", "topic", "partition", "offset", "record_time", "_text",
        F.inline(F.array(typed_struct(F.col("_fields"), needed))),
    )
    dropped = typed.where(~keep_condition(spec))
    return dropped.select(
        "topic", "partition", "offset", rejection_reason(spec).alias("reason"),
        "key", "value", "record_time",
    )


def ingest_counts(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: messages read, rows kept by parsing, rows dropped.

    Both counts come from one pass over each topic, so they describe the
    same snapshot even when the topic is growing.
    """
    from reelstats.schemas import SPECS

    parts = []
    for name, raw in raws.items():
        spec = SPECS[name]
        needed = spec.subset(spec.required)
        staged = raw.select(
            payload_fields(payload_text(F.col("value")), needed.text_schema).alias("_fields")
        )
        flagged = staged.select(F.inline(F.array(typed_struct(F.col("_fields"), needed))))
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("read_count"),
                F.count_if(keep_condition(spec)).alias("parsed_count"),
            ).select(F.lit(name).alias("table"), "read_count", "parsed_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table",
        "read_count",
        "parsed_count",
        (F.col("read_count") - F.col("parsed_count")).alias("dropped_count"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typed tables, over views named after the
# topics. Query checks append their own SELECT to these common table
# expressions. Invalid UTF-8 payloads are treated as unreadable here.

def _sql_int(expr: str, sql_type: str) -> str:
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]*') || "
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]') THEN '' ELSE '0' END AS {sql_type}) END"
    )


def _sql_double(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR lower({t}) IN ('infinity', '+infinity', '-infinity', 'nan') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _sql_payload(topic_view: str) -> str:
    return (
        f"(SELECT partition, \"offset\", timezone('UTC', \"timestamp\") AS record_time, "
        f"CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j "
        f"FROM (SELECT *, try(decode(value)) AS t FROM {topic_view}))"
    )


def _f(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


TYPED_TABLES_SQL = f"""
movies_all AS (
  SELECT partition, "offset", record_time,
         {_sql_int(_f('movieId'), 'INTEGER')} AS movieId,
         {_f('title')} AS title, {_f('genres')} AS genres
  FROM {_sql_payload('movie_messages')}
), movies AS (
  SELECT movieId, title, genres FROM movies_all WHERE movieId IS NOT NULL
), ratings_all AS (
  SELECT partition, "offset", record_time,
         {_sql_int(_f('userId'), 'INTEGER')} AS userId,
         {_sql_int(_f('movieId'), 'INTEGER')} AS movieId,
         {_sql_double(_f('rating'))} AS rating,
         {_sql_int(_f('timestamp'), 'BIGINT')} AS "timestamp"
  FROM {_sql_payload('rating_messages')}
), ratings_meta AS (
  SELECT * FROM ratings_all
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), ratings AS (
  SELECT userId, movieId, rating, "timestamp" FROM ratings_meta
), tags_all AS (
  SELECT partition, "offset", record_time,
         {_sql_int(_f('userId'), 'INTEGER')} AS userId,
         {_sql_int(_f('movieId'), 'INTEGER')} AS movieId,
         {_f('tag')} AS tag,
         {_sql_int(_f('timestamp'), 'BIGINT')} AS "timestamp"
  FROM {_sql_payload('tag_messages')}
), tags AS (
  SELECT userId, movieId, tag, "timestamp" FROM tags_all
  WHERE movieId IS NOT NULL AND tag IS NOT NULL
)"""

PARSE_RATINGS_SQL = f"WITH {TYPED_TABLES_SQL} SELECT * FROM ratings"
PARSE_MOVIES_SQL = f"WITH {TYPED_TABLES_SQL} SELECT * FROM movies"
PARSE_TAGS_SQL = f"WITH {TYPED_TABLES_SQL} SELECT * FROM tags"


def _csv_typed(view: str, spec: TableSpec) -> str:
    cols = []
    for f, t in zip(spec.fields, spec.types):
        q = f'"{f}"'
        if isinstance(t, T.IntegerType):
            cols.append(f"{_sql_int(q, 'INTEGER')} AS {q}")
        elif isinstance(t, T.LongType):
            cols.append(f"{_sql_int(q, 'BIGINT')} AS {q}")
        elif isinstance(t, T.DoubleType):
            cols.append(f"{_sql_double(q)} AS {q}")
        else:
            cols.append(q)
    keep = " AND ".join(
        f'"{f}" IS NOT NULL' + (f' AND NOT isnan("{f}")' if isinstance(t, T.DoubleType) else "")
        for f, t in zip(spec.fields, spec.types)
        if f in spec.required
    )
    return f"SELECT * FROM (SELECT {', '.join(cols)} FROM {view}) WHERE {keep}"


LOAD_MOVIES_CSV_SQL = _csv_typed("movies_csv", MOVIES)
LOAD_RATINGS_CSV_SQL = _csv_typed("ratings_csv", RATINGS)
LOAD_TAGS_CSV_SQL = _csv_typed("tags_csv", TAGS)

INGEST_COUNTS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT 'movies' AS "table", (SELECT count(*) FROM movie_messages) AS read_count,
       (SELECT count(*) FROM movies) AS parsed_count,
       (SELECT count(*) FROM movie_messages) - (SELECT count(*) FROM movies) AS dropped_count
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM rating_messages), (SELECT count(*) FROM ratings),
       (SELECT count(*) FROM rating_messages) - (SELECT count(*) FROM ratings)
UNION ALL
SELECT 'tags', (SELECT count(*) FROM tag_messages), (SELECT count(*) FROM tags),
       (SELECT count(*) FROM tag_messages) - (SELECT count(*) FROM tags)"""


def _reasons(view: str, all_view: str, extra: str) -> str:
    return f"""SELECT m.topic, m.partition, m."offset",
       CASE WHEN m.value IS NULL THEN 'no_value'
            WHEN a.j IS NULL THEN 'not_object'
            WHEN a.movieId IS NULL THEN 'bad_movieId'
            {extra} END AS reason
FROM {view} m JOIN {all_view} a ON m.partition = a.partition AND m."offset" = a."offset"
"""


REJECTED_MESSAGES_SQL = f"""WITH {TYPED_TABLES_SQL},
movies_j AS (SELECT a.*, p.j FROM movies_all a JOIN {_sql_payload('movie_messages')} p USING (partition, "offset")),
ratings_j AS (SELECT a.*, p.j FROM ratings_all a JOIN {_sql_payload('rating_messages')} p USING (partition, "offset")),
tags_j AS (SELECT a.*, p.j FROM tags_all a JOIN {_sql_payload('tag_messages')} p USING (partition, "offset")),
r AS (
{_reasons('movie_messages', 'movies_j', '')}
UNION ALL
{_reasons('rating_messages', 'ratings_j', "WHEN a.rating IS NULL OR isnan(a.rating) THEN 'bad_rating'")}
UNION ALL
{_reasons('tag_messages', 'tags_j', "WHEN a.tag IS NULL THEN 'no_tag'")}
)
SELECT * FROM r WHERE reason IS NOT NULL"""

LOADED_RATINGS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT partition, "offset", userId, movieId, rating, "timestamp" FROM ratings_meta"""
LOADED_TAGS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT partition, "offset", userId, movieId, tag, "timestamp" FROM tags_all
WHERE movieId IS NOT NULL AND tag IS NOT NULL"""


def payload_sql(topic_view: str) -> str:
    """DuckDB subquery with each message's partition, offset, record time and JSON object."""
    return _sql_payload(topic_view)
