"""Catalog jobs: current movie versions, genres, years, versions under review, summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.jobs.common import typed_movies, typed_ratings, typed_tags
from reelstats.operators.pair_stats import movie_rating_sums
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.spread import join_spread
from reelstats.plans import catalog
from reelstats.plans.typed import type_text_rows
from reelstats.runtime import fresh_dir
from reelstats.schemas import MOVIES
from reelstats.sources.tables import TableFolder
from reelstats.streaming.state import KeyedTable

CATALOG_STATE = T.StructType(
    [
        T.StructField("movieId", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def upsert_catalog(spark: SparkSession, table_path: str, typed_batch: DataFrame) -> int:
    """Merge a batch of typed movie messages (with record_time, partition, offset)
    into the catalog table at ``table_path``; returns the number of the change.

    New ids are inserted, older versions replaced; reapplying a batch or
    rerunning after a stop leaves the same table. Only the batch's movies are
    written.
    """
    updates = typed_batch.select(
        "movieId", "title", "genres", F.col("record_time").alias("updated_at"), "offset", "partition"
    )
    return _catalog_table(spark, table_path).apply(updates)


def read_catalog(spark: SparkSession, table_path: str) -> DataFrame:
    return _catalog_table(spark, table_path).read().select(*catalog.CATALOG_COLUMNS)


def _catalog_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, CATALOG_STATE, ["movieId"], order=["updated_at", "offset", "partition"])


def movie_dimension_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole movies topic into a catalog table and return the table."""
    path = table_path or fresh_dir(spark, "movies_table")
    upsert_catalog(spark, path, typed_movies(spark, tables_dir, meta=True))
    return read_catalog(spark, path)


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published version of every movie."""
    return catalog.current_movies(typed_movies(spark, tables_dir, meta=True))


def movie_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year from the ``(YYYY)`` ending each current title."""
    return catalog.release_years(current_catalog(spark, tables_dir))


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (movieId, genre) over every typed movie row."""
    return catalog.movie_genres(typed_movies(spark, tables_dir, fields=("movieId", "genres")))


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: movies carrying it, their rating rows and mean rating."""
    genres = catalog.movie_genres(typed_movies(spark, tables_dir, fields=("movieId", "genres")))
    sums = movie_rating_sums(typed_ratings(spark, tables_dir, fields=("movieId", "rating")))
    joined = genres.join(sums, "movieId", "left")
    agg = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rating_count"),
        F.sum("s").alias("_s"),
    )
    return agg.select(
        "genre", "movie_count", "rating_count",
        F.when(F.col("rating_count") > 0, F.col("_s") / F.col("rating_count")).alias("avg_rating"),
    )


def top_movies_per_genre(spark: SparkSession, tables_dir: str, k: int = 5, min_count: int = 10) -> DataFrame:
    """The ``k`` best-rated movies with more than ``min_count`` ratings in each genre."""
    genres = catalog.movie_genres(typed_movies(spark, tables_dir, fields=("movieId", "genres")))
    sums = movie_rating_sums(typed_ratings(spark, tables_dir, fields=("movieId", "rating"))).where(F.col("n") > min_count)
    stats = sums.select("movieId", F.col("n").alias("rating_count"), (F.col("s") / F.col("n")).alias("avg_rating"))
    joined = genres.join(stats, "movieId")
    ranked = top_k_per_group(joined, ["genre"], k, [F.col("avg_rating").desc(), F.col("movieId").asc()])
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movieId", "rating_count", "avg_rating")


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, genre): rating rows and mean; a rating counts in each genre of its movie."""
    genres = catalog.movie_genres(typed_movies(spark, tables_dir))
    ratings = typed_ratings(spark, tables_dir).where(F.col("userId").isNotNull())
    per_pair = ratings.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )
    joined = join_spread(per_pair, genres, ["movieId"])
    agg = joined.groupBy("userId", "genre").agg(F.sum("c").alias("rating_count"), F.sum("s").alias("_s"))
    return agg.select("userId", "genre", "rating_count", (F.col("_s") / F.col("rating_count")).alias("avg_rating"))


def duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids with more than one (title, genres) version."""
    return catalog.duplicate_movie_ids(typed_movies(spark, tables_dir))


def movie_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tagged movie: tag rows, distinct tags, most used tag."""
    return catalog.movie_tag_profile(typed_tags(spark, tables_dir, fields=("movieId", "tag")))


def movie_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One serving row per current catalog movie, written as a table (replacing the old one)."""
    summary = catalog.movie_summary(
        current_catalog(spark, tables_dir), typed_ratings(spark, tables_dir, fields=("movieId", "rating")),
        typed_tags(spark, tables_dir, fields=("movieId", "tag")),
    )
    target = out_dir or fresh_dir(spark, "movie_summary")
    summary.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids with no catalog row."""
    return catalog.orphan_ratings(typed_ratings(spark, tables_dir, fields=("movieId",)),
                                  typed_movies(spark, tables_dir, fields=("movieId",)))


def untagged_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies that carry no tag."""
    return catalog.untagged_rated_movies(typed_ratings(spark, tables_dir, fields=("movieId",)),
                                         typed_tags(spark, tables_dir, fields=("movieId",)))


def genre_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating per genre and UTC month of the payload time."""
    genres = catalog.movie_genres(typed_movies(spark, tables_dir, fields=("movieId", "genres")))
    ratings = typed_ratings(spark, tables_dir, fields=("movieId", "rating", "timestamp"))
    return catalog.genre_monthly_trend(genres, ratings)


def movie_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each movie's title and genres, with the time span in which it was current."""
    return catalog.version_history(typed_movies(spark, tables_dir, meta=True))


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies on which the catalog export and the movies topic disagree, and how."""
    exported = type_text_rows(TableFolder(spark, tables_dir).csv_drop("movies"), MOVIES)
    return catalog.catalog_differences(exported, current_catalog(spark, tables_dir))
