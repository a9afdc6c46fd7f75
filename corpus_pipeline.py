"""From raw documents to packed training sequences: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.contamination import SHINGLE_WORDS, find_contamination
from reelstats.llm.near_duplicates import group_near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.quality import judge_documents, without_lines
from reelstats.llm.secrets import find_secrets, redact
from reelstats.runtime import discard, materialize, tables_written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the rules; take a host's repeated lines out of the others.

    Null and empty texts fail. An empty table stays empty, here and in all stages.
    """
    judged = judge_documents(docs, keep=COLUMNS).where("kept")
    return _with_text(judged, without_lines(F.col("text"), F.col("removed")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat a doc_id and text.

    Documents without words or without a doc_id are nobody's copies and stay.
    """
    copies = materialize(group_near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "copies")
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(copies, "doc_id", "left_anti").select(COLUMNS)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null texts contain none.

    Items of fewer than five words drop nothing: clean texts hold such phrases too.
    """
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), least_words=SHINGLE_WORDS)
    return docs.join(found, "doc_id", "left_anti").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep every document, repeated rows and null texts too, with a mask in place of each secret."""
    found = find_secrets(docs, keep=COLUMNS)
    return _with_text(found, redact(F.col("text"), F.sort_array(F.concat("base", "linked"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut and pack the documents' token ids into training sequences; a null text has its end token alone."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents of ``tables``, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        with tables_written() as intermediates:
            before, docs = docs, materialize(stage(spark, docs, tables), name.replace(" ", "-"))
        discard(before, *(table for table in intermediates if table is not docs))
    return docs
