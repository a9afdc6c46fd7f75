"""Credentials in texts: clear patterns, and weaker parts that are reported only where they complete each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text_columns import let, running
from reelstats.runtime import materialize

# Clear patterns: (kind, pattern, group whose length counts, least length).
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CLEAR = (("assign", ASSIGN, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16))
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Weaker parts: names of accounts, long mixed strings, and addresses of services.
IDENTIFIER = r"""(?i)(?:access_?key_?id|client_?id|account|user(?:name)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
BARE_SECRET = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}"
ENDPOINT = r"(?:https?|postgres|mysql|redis|amqp|s3)://[^\x20\t-\r\"'<>]+"
SCOPE = 300
KINDS = ("assign", "access", "hex", "secret", "endpoint")
SPAN = "array<struct<start:int,kind:int,end:int>>"
MASK = "[secret]"
BLOCK = 1024  # characters; masking reads a long text in such blocks


def spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """(start, kind, end) in code points of the leftmost matches whose ``group`` has ``least`` characters or more."""
    regex = F.lit(pattern)

    def place(found: Column, gaps: Column, sizes: Column) -> Column:
        reach = F.transform(found, lambda f, i: F.char_length(gaps[i]) + F.char_length(f))
        return let(running(reach, lambda a, b: a + b), lambda ends: F.filter(
            F.transform(found, lambda f, i: F.struct(
                (ends[i] - F.char_length(f)).alias("start"), F.lit(kind).alias("kind"), ends[i].alias("end"),
            )),
            lambda _, i: F.char_length(sizes[i]) >= least,
        ))

    def place_all(found: Column) -> Column:
        measured = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
        placed = let(F.split(text, pattern), lambda gaps: let(measured, lambda sizes: place(found, gaps, sizes)))
        return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(placed.cast(SPAN))

    return let(F.regexp_extract_all(text, regex, F.lit(0)), place_all)


def _where(condition: Column, found: Column) -> Column:
    return F.when(condition, found).otherwise(F.array().cast(SPAN))


def _parts(scanned: DataFrame, column: str) -> DataFrame:
    parts = scanned.select("_row", F.explode(column).alias("p"))
    return parts.select("_row", "p.start", "p.kind", "p.end", F.floor(F.col("p.start") / SCOPE).alias("cell"))


def _within_scope(parts: DataFrame, others: DataFrame) -> DataFrame:
    """Interval join: the ``parts`` that begin within ``SCOPE`` characters of one of ``others`` in their document.

    Both sides meet in cells of one scope's width, which hold few spans each.
    """
    near = others.select(
        F.col("_row").alias("r"), F.col("start").alias("s"), F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("c"),
    )
    close = (F.col("_row") == F.col("r")) & (F.col("cell") == F.col("c")) & (F.abs(F.col("start") - F.col("s")) <= SCOPE)
    return parts.join(near, close, "left_semi")


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (doc_id, text, ...) with ``base`` and ``linked`` spans.

    ``base`` has the matches of the clear patterns. ``linked`` adds long mixed
    strings near an account name or access key, and service addresses near
    both such a string and a name: alone, none of these is reported. A null
    text counts as empty and has no spans; repeated rows are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    named = F.lit(False)
    for word in KEYWORDS:
        named = named | F.contains(lower, F.lit(word))
    (_, assign, group, least), (_, access, _, access_least), (_, digits, _, _) = CLEAR
    scanned = docs.select(
        *keep or ["doc_id"],
        F.monotonically_increasing_id().alias("_row"),
        F.sort_array(F.concat(
            _where(named, spans(text, 0, assign, group, least)),
            _where(F.contains(text, F.lit("AKIA")), spans(text, 1, access, 0, access_least)),
            spans(text, 2, digits),
        )).alias("base"),
        _where(text.rlike(IDENTIFIER), spans(text, -1, IDENTIFIER)).alias("_names"),
        _where(text.rlike(r"[A-Za-z0-9+/]{32}"), spans(text, 3, BARE_SECRET)).alias("_bare"),
        _where(F.contains(text, F.lit("://")), spans(text, 4, ENDPOINT)).alias("_endpoints"),
    )
    scanned = materialize(scanned, "secrets")
    names = F.concat("_names", F.filter("base", lambda s: s["kind"] == 1))
    possible = scanned.select("_row", "_bare", "_endpoints", names.alias("_names")).where((F.size("_names") > 0) & (F.size("_bare") > 0))
    identifiers = _parts(possible, "_names")
    bare = _within_scope(_parts(possible, "_bare"), identifiers)
    endpoints = _within_scope(_within_scope(_parts(possible, "_endpoints"), identifiers), bare)
    linked = bare.union(endpoints).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    found = scanned.drop("_names", "_bare", "_endpoints").join(linked, "_row", "left").drop("_row")
    return found.withColumn("linked", F.coalesce("linked", F.array().cast(SPAN)))


def span_text(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into ``blocks`` of ``BLOCK`` characters."""
    first, last = (start / BLOCK).cast("int"), (end / BLOCK).cast("int")
    head, tail = F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, last), F.lit(""))
    inside = F.substring(head, start % BLOCK + 1, end - start)
    across = F.concat(
        F.substring(head, start % BLOCK + 1, F.lit(BLOCK)),
        F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(tail, F.lit(1), end % BLOCK),
    )
    return F.when(first == last, inside).otherwise(across)


def redact(text: Column, found: Column) -> Column:
    """``text`` with ``MASK`` in place of each span of ``found``, which ascend; overlapping spans share one."""
    def mask(blocks: Column, reached: Column) -> Column:
        pieces = F.transform(found, lambda span, i: F.struct(
            F.when(i > 0, F.get(reached, i - 1)).otherwise(0).alias("start"), span["start"].alias("end"),
        ))
        rest = F.array(F.struct(F.element_at(reached, -1).alias("start"), F.char_length(text).alias("end")))
        plain = F.filter(F.concat(pieces, rest), lambda p: p["start"] <= p["end"])
        return F.array_join(F.transform(plain, lambda p: _between(blocks, p["start"], p["end"])), MASK)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = F.transform(found, lambda span: span["end"])
    masked = let(blocks, lambda b: let(running(ends, F.greatest), lambda reached: mask(b, reached)))
    return F.when(F.size(found) > 0, masked).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    every = F.sort_array(F.concat("base", "linked"))
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(every).alias("spans"))
