"""Activity jobs over the ratings and tags topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs.common import first_ratings, typed_ratings, typed_tags
from reelstats.plans import activity, history
from reelstats.sources.tables import TableFolder


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings given, mean, distinct movies, first and last payload time."""
    return activity.user_rating_stats(typed_ratings(spark, tables_dir))


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each movie (latest payload time wins) and how many rows the pair has."""
    return activity.latest_user_ratings(typed_ratings(spark, tables_dir, meta=True))


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (movie, rating value)."""
    return activity.movie_rating_histogram(typed_ratings(spark, tables_dir, fields=("movieId", "rating")))


def invalid_rating_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating values outside the ten half steps 0.5..5, with their row counts."""
    return activity.invalid_rating_values(typed_ratings(spark, tables_dir, fields=("movieId", "rating")))


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, mean and distinct raters per UTC day of the payload time."""
    return activity.daily_rating_counts(typed_ratings(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, mean and distinct movies per UTC month ('YYYY-MM') of the payload time."""
    return activity.monthly_rating_trend(typed_ratings(spark, tables_dir))


def trending_movies(spark: SparkSession, tables_dir: str, k: int = 20, days: int = 30) -> DataFrame:
    """The movies whose rating count grew most in the last 30 days of data vs the 30 days before."""
    return activity.trending_movies(typed_ratings(spark, tables_dir), k, days)


def rating_drift(spark: SparkSession, tables_dir: str, split: int = 1_650_000_000) -> DataFrame:
    """Per movie, the change of its mean rating across the split time (10+ ratings each side)."""
    return activity.rating_drift(typed_ratings(spark, tables_dir), split)


def late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating messages published more than a day after their payload time."""
    return activity.late_ratings(typed_ratings(spark, tables_dir, meta=True))


def median_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median rating per movie."""
    return activity.median_rating_per_movie(typed_ratings(spark, tables_dir, fields=("movieId", "rating")))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct raters per movie (HyperLogLog++)."""
    return activity.approx_distinct_raters(typed_ratings(spark, tables_dir))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rating per movie ranked within 0.1% of the middle, from a bounded quantile summary."""
    return activity.approx_median_rating(typed_ratings(spark, tables_dir, fields=("movieId", "rating")))


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most used tags with their row counts."""
    return activity.approx_top_tags(typed_tags(spark, tables_dir, fields=("movieId", "tag")), k)


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of the typed ratings (hash of seed, partition, offset)."""
    return activity.sample_ratings(typed_ratings(spark, tables_dir, meta=True), fraction, seed)


def stratified_sample_ratings(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Up to k randomly chosen ratings per movie, the same at any partitioning."""
    return activity.stratified_sample_ratings(typed_ratings(spark, tables_dir, meta=True), k, seed)


def top_movies_damped(spark: SparkSession, tables_dir: str, k: int = 10, damping: float = 10.0) -> DataFrame:
    """The ten best movies by a mean damped toward the overall mean."""
    return activity.top_movies_damped(typed_ratings(spark, tables_dir, fields=("movieId", "rating")), k, damping)


def user_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Rating sessions per user, split at gaps of more than 30 minutes."""
    return activity.user_sessions(typed_ratings(spark, tables_dir), gap)


def burst_raters(spark: SparkSession, tables_dir: str, width: int = 3600, threshold: int = 100) -> DataFrame:
    """Users with more than 100 ratings within one hour."""
    return activity.burst_raters(typed_ratings(spark, tables_dir), width, threshold)


def ratings_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept ratings, mean and raters per client application."""
    return activity.ratings_by_client(activity.ratings_with_client(TableFolder(spark, tables_dir).messages("ratings")))


def client_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's ratings that each client application version sent."""
    return activity.client_version_adoption(activity.ratings_with_client(TableFolder(spark, tables_dir).messages("ratings")))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who started rating in one month, how many rate in each later month."""
    return activity.user_retention_cohorts(typed_ratings(spark, tables_dir))


def rater_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each user's ratings agree with everyone else's."""
    return activity.rater_agreement(activity.latest_user_ratings(typed_ratings(spark, tables_dir, meta=True)))


def rating_wave_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a movie got far more ratings than in the four weeks before, and both means."""
    return history.rating_waves(history.plausible_ratings(first_ratings(spark, tables_dir)))
