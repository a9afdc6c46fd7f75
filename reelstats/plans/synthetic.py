"""Seeded synthetic movies, ratings and tags in the shape of the CSV exports.

Every draw is a hash of (seed, column name, row id), so a table does not
depend on how many partitions generate it, and the same seed always
gives the same rows. Whole ratings are written without ``.0`` as the
exports do. The tables are built by ``spark.range`` and scale to any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Range of generated epoch-second timestamps, both ends included.
FIRST_SECOND = 1_600_000_000
LAST_SECOND = 1_700_000_000


def seeded_draw(seed: int, column: str, row_id: Column) -> Column:
    """A non-negative 60-bit integer fixed by the seed, a column name and the row id:
    the first 15 hex digits of ``md5("<seed>:<column>:<id>")``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, column: str, row_id: Column, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]``, both ends included."""
    return (F.lit(low) + F.pmod(seeded_draw(seed, column, row_id), F.lit(high - low + 1))).cast("bigint")


def uniform_choice(seed: int, column: str, row_id: Column, pool: tuple[str, ...]) -> Column:
    index = uniform_int(seed, column, row_id, 1, len(pool)).cast("int")
    return F.element_at(F.array(*[F.lit(p) for p in pool]), index)


def _rating_text(half_steps: Column) -> Column:
    """Half steps 1..10 as the export writes them: '4' for 4.0, '4.5' for 4.5."""
    whole = (half_steps / 2).cast("int").cast("string")
    return F.when(half_steps % 2 == 0, whole).otherwise(F.concat(whole, F.lit(".5")))


def generate_movies(spark: SparkSession, genres: tuple[str, ...], n: int = 100, seed: int = 42) -> DataFrame:
    """``movieId`` 1..n, title ``Movie <id>``, one of ``genres`` each (all as text)."""
    ids = spark.range(1, n + 1)
    return ids.select(
        F.col("id").cast("string").alias("movieId"),
        F.format_string("Movie %d", F.col("id")).alias("title"),
        uniform_choice(seed, "genres", F.col("id"), genres).alias("genres"),
    )


def generate_ratings(spark: SparkSession, n: int = 1000, users: int = 50, movies: int = 100,
                     seed: int = 42) -> DataFrame:
    """``n`` ratings: uniform user, movie, half-step rating 0.5..5 and time (all as text)."""
    ids = spark.range(n)
    i = F.col("id")
    return ids.select(
        uniform_int(seed, "userId", i, 1, users).cast("string").alias("userId"),
        uniform_int(seed, "movieId", i, 1, movies).cast("string").alias("movieId"),
        _rating_text(uniform_int(seed, "rating", i, 1, 10)).alias("rating"),
        uniform_int(seed, "timestamp", i, FIRST_SECOND, LAST_SECOND).cast("string").alias("timestamp"),
    )


def generate_tags(spark: SparkSession, tags: tuple[str, ...], n: int = 300, users: int = 50, movies: int = 100,
                  seed: int = 42) -> DataFrame:
    """``n`` tag rows: uniform user, movie, one of ``tags`` and time (all as text)."""
    ids = spark.range(n)
    i = F.col("id")
    return ids.select(
        uniform_int(seed, "userId", i, 1, users).cast("string").alias("userId"),
        uniform_int(seed, "movieId", i, 1, movies).cast("string").alias("movieId"),
        uniform_choice(seed, "tag", i, tags).alias("tag"),
        uniform_int(seed, "timestamp", i, FIRST_SECOND, LAST_SECOND).cast("string").alias("timestamp"),
    )


def write_generated(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a generated table as header CSV files, or as one."""
    from reelstats.sources.csv_drop import write_csv_report

    write_csv_report(df, path, single_file)


# Reference SQL (DuckDB) for one draw, to check the hash reproduces outside Spark.
SEEDED_DRAW_SQL = (
    "SELECT CAST(('0x' || substr(md5(concat_ws(':', '{seed}', '{column}', CAST({row_id} AS VARCHAR))), 1, 15)) "
    "AS BIGINT)"
)
