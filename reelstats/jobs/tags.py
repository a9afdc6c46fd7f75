"""Tag vocabulary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.jobs.common import typed_ratings, typed_tags
from reelstats.plans import tags
from reelstats.plans.models import SPLIT


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact tag text: rows, distinct movies and distinct users."""
    return tags.tag_counts(typed_tags(spark, tables_dir))


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag spellings that share a normal form (case, white space, Unicode form), for clean-up."""
    return tags.tag_variants(typed_tags(spark, tables_dir, fields=("movieId", "tag")))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tags on common movies, with the number of movies they share."""
    return tags.tag_cooccurrence(typed_tags(spark, tables_dir, fields=("movieId", "tag")))


def worst_tags_normalized(spark: SparkSession, tables_dir: str, k: int = 5, min_count: int = 10) -> DataFrame:
    """The worst-rated tags after merging spellings with the same normal form."""
    return tags.worst_tags_normalized(typed_ratings(spark, tables_dir, fields=("movieId", "rating")),
                                      typed_tags(spark, tables_dir, fields=("movieId", "tag")), k, min_count)


def tag_cleanup_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag texts that look like junk: without letters, or one phrase repeated at length."""
    return tags.cleanup_candidates(typed_tags(spark, tables_dir, fields=("movieId", "tag")))


def tag_rating_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each tag by itself goes with higher or lower movie ratings."""
    return tags.rating_effects(typed_ratings(spark, tables_dir, fields=("movieId", "rating")),
                               typed_tags(spark, tables_dir, fields=("movieId", "tag")))


def tag_suggestions(spark: SparkSession, tables_dir: str, until: int = SPLIT, k: int = 10) -> DataFrame:
    """``k`` further tags for each movie, learned from tags applied before ``until`` (epoch seconds)."""
    known = typed_tags(spark, tables_dir, fields=("movieId", "tag", "timestamp")).where(F.col("timestamp").between(0, until - 1))
    return tags.tag_suggestions(known, k)
