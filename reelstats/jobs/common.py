"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.audit import dedupe_messages
from reelstats.plans.typed import MESSAGE_META, parse_movies, parse_ratings, parse_tags
from reelstats.sources.tables import TableFolder


def typed_movies(spark: SparkSession, tables_dir: str, meta: bool = False, fields=None) -> DataFrame:
    """Typed movies; ``fields`` limits parsing to the payload fields a job uses."""
    return parse_movies(TableFolder(spark, tables_dir).messages("movies"), MESSAGE_META if meta else None, fields)


def typed_ratings(spark: SparkSession, tables_dir: str, meta: bool = False, fields=None) -> DataFrame:
    """Typed ratings; ``fields`` limits parsing to the payload fields a job uses."""
    return parse_ratings(TableFolder(spark, tables_dir).messages("ratings"), MESSAGE_META if meta else None, fields)


def typed_tags(spark: SparkSession, tables_dir: str, meta: bool = False, fields=None) -> DataFrame:
    """Typed tags; ``fields`` limits parsing to the payload fields a job uses."""
    return parse_tags(TableFolder(spark, tables_dir).messages("tags"), MESSAGE_META if meta else None, fields)


def first_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings with partition, offset and record time, leaving out messages published again."""
    return parse_ratings(dedupe_messages(TableFolder(spark, tables_dir).messages("ratings")), MESSAGE_META)
