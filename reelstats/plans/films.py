"""Films that the catalog holds under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.pair_stats import movie_rating_sums
from reelstats.operators.spread import join_spread


def film_name(title: Column) -> Column:
    """A title without its closing year, case, accents, white space and punctuation, in Arrow batches."""

    def names(titles):
        import re
        import unicodedata as ud

        accents = re.compile("[\u0300-\u036f]")

        def one(text):
            plain = accents.sub("", ud.normalize("NFKD", text)).lower()
            return "".join(c for c in plain if ud.category(c)[0] in "LMN")

        return titles.map(one, na_action="ignore")

    return F.pandas_udf(names, "string")(F.regexp_replace(title, r"\([0-9]{4}\)[\s\p{Z}]*$", ""))


def films(release_years: DataFrame) -> DataFrame:
    """``(movieId, film_id, film_movies)``: movies of one year and name are one film under its smallest id.

    A movie without a year, or whose name has no letter or number, is a film by itself.
    """
    named = release_years.select("movieId", "release_year", film_name(F.col("title")).alias("name"))
    groups = named.where(F.col("release_year").isNotNull() & (F.col("name") != "")).groupBy("release_year", "name").agg(
        F.min("movieId").alias("film_id"), F.count(F.lit(1)).alias("film_movies")
    )
    found = join_spread(named, groups, ["release_year", "name"], "left")
    return found.select("movieId", F.coalesce("film_id", "movieId").alias("film_id"), F.coalesce("film_movies", F.lit(1)).alias("film_movies"))


def under_films(rows: DataFrame, films: DataFrame) -> DataFrame:
    """``rows`` with each ``movieId`` replaced by its film's; ids outside the catalog stay."""
    found = join_spread(rows, films.select("movieId", "film_id"), ["movieId"], "left")
    return found.withColumn("movieId", F.coalesce("film_id", "movieId")).select(*rows.columns)


def film_figures(films: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every movie with its film's number of ratings, their mean, and number of tags.

    ``ratings`` and ``tags`` come from :func:`under_films`.
    """
    rated = movie_rating_sums(ratings).select(F.col("movieId").alias("film_id"), "n", "s")
    tagged = tags.groupBy(F.col("movieId").alias("film_id")).agg(F.count(F.lit(1)).alias("t"))
    return films.join(rated, "film_id", "left").join(tagged, "film_id", "left").select(
        "movieId", "film_id", "film_movies", F.coalesce("n", F.lit(0)).cast("bigint").alias("rating_count"),
        (F.col("s") / F.col("n")).alias("avg_rating"), F.coalesce("t", F.lit(0)).cast("bigint").alias("tag_rows"),
    )
