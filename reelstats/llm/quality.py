"""Quality rules for documents: repetition inside a text, and lines that a host repeats across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text_columns import WHITE, indexes, let, words
from reelstats.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LINE_DOCUMENTS = 20
SHORT_LINE_WORDS = 4  # lines with fewer words recur in prose by chance, so more documents are asked for
MAX_SHORT_LINE_DOCUMENTS = 100
MAX_REMOVED_PERCENT = 70
SYMBOLS = "#*$%&|<>"
SALTS = 16


def _windows(tokens: Column) -> Column:
    """(hash, position) of every three-word window, in order of the hashes."""
    return F.sort_array(F.transform(
        indexes(F.size(tokens) - 2),
        lambda i: F.struct(F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]).alias("h"), i.alias("i")),
    ))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in windows found twice or more, each counted once."""
    twice = F.filter(windows, lambda w, k: (
        ((k > 0) & (F.get(windows, k - 1)["h"] == w["h"])) | F.coalesce(F.get(windows, k + 1)["h"] == w["h"], F.lit(False))
    ))
    covered = F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def plain_line(line: Column) -> Column:
    """A line in lower case with single spaces, so that spellings of one line are equal."""
    return F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE)), "[\\x20\\t-\\r]+", " "))


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measure_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each document: ``keep``, its figures, its lines as (key, words), and a hash of its whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    found = let(words(text), lambda w: let(_windows(w), lambda s: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(s).alias("n_repeat_words"),
    )))
    by_line = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform(x, lambda y: let(plain_line(y), lambda z: F.struct(
            F.xxhash64(z).alias("line"), F.size(F.split(z, " ")).alias("words"),
        ))).alias("lines"),
    ))
    measured = docs.select(
        *keep,
        F.coalesce("source", F.lit("")).alias("_host"),
        F.octet_length(text).alias("_bytes"),
        F.octet_length(_without(text, SYMBOLS)).alias("_plain"),
        F.char_length(_without(text, WHITE)).cast("long").alias("word_chars"),
        F.xxhash64(text).alias("_text_hash"),
        found.alias("_found"), by_line.alias("_by_line"),
    )
    return measured.select(
        *keep, F.monotonically_increasing_id().alias("_row"), "_host", "word_chars", "_found.n_words",
        (F.col("_bytes") - F.col("_plain")).cast("long").alias("n_symbols"),
        "_found.n_repeat_words", "_by_line.n_dup_lines", "_text_hash", F.col("_by_line.lines").alias("_lines"),
    )


def common_lines(lines: DataFrame, max_documents: int, max_short: int) -> DataFrame:
    """(_host, line, first) found in more than ``max_documents`` different documents of a host, or ``max_short`` for short lines.

    Documents with the same whole text are copies and count once, so that
    copies alone don't make their own lines common. ``first`` is the first row
    with the line.
    """
    different = lines.groupBy("_host", "line", "words", "_text_hash").agg(F.min("_row").alias("first"))
    different = different.groupBy("_host", "line", "words").agg(F.count(F.lit(1)).alias("count"), F.min("first").alias("first"))
    limit = F.when(F.col("words") < SHORT_LINE_WORDS, max_short).otherwise(max_documents)
    return different.where(F.col("count") > limit).select("_host", "line", "first")


def judge_documents(
    docs: DataFrame, keep: list[str] | None = None, max_documents: int = MAX_LINE_DOCUMENTS, max_short: int = MAX_SHORT_LINE_DOCUMENTS
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (doc_id, text, source, ...), figures, ``removed`` and ``kept``.

    A document fails with fewer than ``MIN_WORDS`` words, with more than
    ``MAX_REPEAT_PERCENT`` of them in repeated three-word windows, or when the
    lines that its host repeats across more than ``max_documents`` documents
    (``max_short`` for lines under ``SHORT_LINE_WORDS`` words) hold more than ``MAX_REMOVED_PERCENT`` of them. ``removed`` lists the keys
    of those lines, for ``without_lines``. The first document with a line keeps
    it, so that one of many near copies stays whole. A null text has no words and fails;
    a null source is a host of its own; repeated rows are judged one by one.
    """
    measured = materialize(measure_documents(docs, keep or ["doc_id"]), "quality-figures")
    lines = measured.select("_row", "_host", F.explode("_lines").alias("l"))
    lines = lines.select("_row", "_host", "l.line", "l.words")
    once = measured.select("_row", "_host", "_text_hash", F.explode(F.array_distinct("_lines")).alias("l")).select("_row", "_host", "_text_hash", "l.*")
    common = common_lines(once, max_documents, max_short)
    salted = common.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    hits = lines.withColumn("_salt", F.pmod("_row", F.lit(SALTS)).cast("int")).join(salted, ["_host", "line", "_salt"])
    hits = hits.where("_row <> first")
    removed = hits.groupBy("_row").agg(F.sum("words").alias("_gone"), F.collect_set("line").alias("removed"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = 100 * F.coalesce("_gone", F.lit(0)) > MAX_REMOVED_PERCENT * F.col("n_words")
    judged = measured.drop("_lines", "_host", "_text_hash").join(removed, "_row", "left")
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~depleted).drop("_row", "_gone")


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose keys ``removed`` lists; unchanged where it is null."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, F.xxhash64(plain_line(x))))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    judged = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_common_lines"),
    )
