"""The movie catalog: current versions, genres, release years, versions under review,
and the join of catalog, rating and tag figures into one serving row per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.latest import latest_by
from reelstats.operators.pair_stats import movie_rating_sums, tag_movie_counts
from reelstats.plans.typed import LOAD_MOVIES_CSV_SQL, TYPED_TABLES_SQL

CATALOG_COLUMNS = ("movieId", "title", "genres", "updated_at")


def current_movies(typed_movies: DataFrame) -> DataFrame:
    """The latest version of each movie: by record time, then higher offset, then
    higher partition. ``typed_movies`` carries ``record_time``, ``partition``, ``offset``.
    """
    latest = latest_by(
        typed_movies,
        keys=["movieId"],
        order=["record_time", "offset", "partition"],
        payload=["title", "genres"],
    )
    return latest.select("movieId", "title", "genres", F.col("record_time").alias("updated_at"))


def merge_catalog(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newer versions into a catalog; an older version never replaces a newer one.

    Both inputs have the catalog columns plus ``offset`` and ``partition`` of the
    version's message. Merging is associative and idempotent, so batches may
    be applied in any split and reapplied safely.
    """
    both = current.unionByName(updates)
    latest = latest_by(
        both, keys=["movieId"], order=["updated_at", "offset", "partition"], payload=["title", "genres"]
    )
    return latest.select("movieId", "title", "genres", "updated_at", "offset", "partition")


def _changes(versions: DataFrame, *group: str) -> DataFrame:
    """Rows whose title or genres differ from those of the row before them in their group."""
    before = F.lag(F.struct("title", "genres")).over(Window.partitionBy(*group).orderBy("valid_from"))
    return versions.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct("title", "genres"))).drop("_before")


def version_history(typed_movies: DataFrame) -> DataFrame:
    """Every version of each movie with the span ``valid_from`` to ``valid_to`` in which it was current.

    ``typed_movies`` carries ``record_time``, ``partition``, ``offset``; of
    messages with one record time the highest offset, then partition, counts.
    Repeats within a month go first, so that a movie that is republished all
    the time leaves few rows to order as a whole.
    """
    versions = latest_by(typed_movies, keys=["movieId", "record_time"], order=["offset", "partition"], payload=["title", "genres"])
    versions = versions.select("movieId", "title", "genres", F.col("record_time").alias("valid_from"))
    monthly = _changes(versions.withColumn("_month", F.date_trunc("month", "valid_from")), "movieId", "_month").drop("_month")
    following = F.lead("valid_from").over(Window.partitionBy("movieId").orderBy("valid_from"))
    return _changes(monthly, "movieId").withColumn("valid_to", following)


def catalog_differences(exported: DataFrame, current: DataFrame) -> DataFrame:
    """``(movieId, status)`` for movies on which an export and the current catalog disagree.

    A movie agrees when one of its export rows has the current title and
    genres; NULL equals the empty text.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("title", "genres")]
    ours = exported.select("movieId", F.struct(*texts).alias("exported")).distinct()
    theirs = current.select("movieId", F.struct(*texts).alias("published"))
    status = (
        F.when(F.max("published").isNull(), "missing_in_topic")
        .when(F.max("exported").isNull(), "missing_in_export")
        .when(~F.bool_or(F.col("exported") == F.col("published")), "different")
    )
    both = ours.join(theirs, "movieId", "full_outer").groupBy("movieId").agg(status.alias("status"))
    return both.where(F.col("status").isNotNull())


def movie_genres(typed_movies: DataFrame) -> DataFrame:
    """One row per distinct (movieId, genre): genres split on ``|``, trimmed, lower-cased."""
    pieces = F.explode(F.split(F.col("genres"), r"\|")).alias("piece")
    exploded = typed_movies.where(F.col("genres").isNotNull()).select("movieId", pieces)
    genre = F.lower(F.regexp_replace(F.col("piece"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (
        exploded.select("movieId", genre.alias("genre"))
        .where(F.col("genre") != "")
        .distinct()
    )


def release_years(catalog: DataFrame) -> DataFrame:
    """Four-digit year from a title ending in ``(YYYY)``, outer white space ignored."""
    year = F.regexp_extract(F.col("title"), r"\(([0-9]{4})\)[\s\p{Z}]*$", 1)
    return catalog.select(
        "movieId", "title", F.when(year != "", year.cast("int")).alias("release_year")
    )


def duplicate_movie_ids(typed_movies: DataFrame) -> DataFrame:
    """Movie ids with two or more distinct (title, genres) versions, NULL equal to NULL."""
    per_version = typed_movies.groupBy("movieId", "title", "genres").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_version.groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("c").alias("messages"))
        .where(F.col("versions") >= 2)
    )


def movie_tag_profile(tags: DataFrame) -> DataFrame:
    """Per tagged movie: tag rows, distinct tags, and the most used tag (ties to the
    smallest text) with its row count."""
    counts = tag_movie_counts(tags)
    top = F.min(F.struct((-F.col("m")).alias("neg"), F.col("tag").alias("tag"))).alias("_top")
    agg = counts.groupBy("movieId").agg(
        F.sum("m").alias("tag_rows"), F.count(F.lit(1)).alias("distinct_tags"), top
    )
    return agg.select(
        "movieId",
        "tag_rows",
        "distinct_tags",
        F.col("_top.tag").alias("top_tag"),
        (-F.col("_top.neg")).alias("top_tag_rows"),
    )


def movie_summary(catalog: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per catalog movie with rating count and mean, tag rows and top tag."""
    sums = movie_rating_sums(ratings)
    profile = movie_tag_profile(tags).select("movieId", "tag_rows", "top_tag")
    out = catalog.select("movieId", "title", "genres").join(sums, "movieId", "left").join(
        profile, "movieId", "left"
    )
    return out.select(
        "movieId",
        "title",
        "genres",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rating_count"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
        F.coalesce(F.col("tag_rows"), F.lit(0)).cast("bigint").alias("tag_rows"),
        "top_tag",
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids without any catalog row, with their rating counts."""
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_count"))
    return counts.join(movies.select("movieId").distinct(), "movieId", "left_anti")


def untagged_rated_movies(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Rated movies with no tag row at all (an empty tag counts), with rating counts."""
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_count"))
    return counts.join(tags.select("movieId").distinct(), "movieId", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CURRENT = """current_movies AS (
  SELECT movieId, title, genres, record_time AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId
                                 ORDER BY record_time DESC, "offset" DESC, partition DESC) AS rn
    FROM movies_all WHERE movieId IS NOT NULL) WHERE rn = 1)"""

MOVIE_DIMENSION_UPSERT_SQL = f"WITH {TYPED_TABLES_SQL}, {_CURRENT} SELECT * FROM current_movies"

MOVIE_RELEASE_YEARS_SQL = f"""WITH {TYPED_TABLES_SQL}, {_CURRENT}
SELECT movieId, title,
       CASE WHEN regexp_matches(title, '[(][0-9]{{4}}[)]\\s*$')
            THEN CAST(regexp_extract(title, '[(]([0-9]{{4}})[)]\\s*$', 1) AS INTEGER) END AS release_year
FROM current_movies"""

_GENRES = """movie_genres AS (
  SELECT DISTINCT movieId, lower(trim(g)) AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
  WHERE lower(trim(g)) <> '')"""

MOVIE_GENRES_SQL = f"WITH {TYPED_TABLES_SQL}, {_GENRES} SELECT * FROM movie_genres"

GENRE_STATS_SQL = f"""WITH {TYPED_TABLES_SQL}, {_GENRES}
SELECT genre, count(DISTINCT g.movieId) AS movie_count, count(r.movieId) AS rating_count,
       avg(r.rating) AS avg_rating
FROM movie_genres g LEFT JOIN ratings r USING (movieId) GROUP BY genre"""

TOP_MOVIES_PER_GENRE_SQL = f"""WITH {TYPED_TABLES_SQL}, {_GENRES},
stats AS (SELECT movieId, count(*) AS rating_count, avg(rating) AS avg_rating
          FROM ratings GROUP BY movieId HAVING count(*) > 10)
SELECT genre, rank, movieId, rating_count, avg_rating FROM (
  SELECT genre, movieId, rating_count, avg_rating,
         row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movieId) AS rank
  FROM movie_genres JOIN stats USING (movieId)) WHERE rank <= 5"""

USER_GENRE_PROFILE_SQL = f"""WITH {TYPED_TABLES_SQL}, {_GENRES}
SELECT userId, genre, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings JOIN movie_genres USING (movieId) WHERE userId IS NOT NULL
GROUP BY userId, genre"""

DUPLICATE_MOVIE_IDS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT movieId, count(*) AS versions, sum(c) AS messages FROM (
  SELECT movieId, title, genres, count(*) AS c FROM movies GROUP BY movieId, title, genres)
GROUP BY movieId HAVING count(*) >= 2"""

MOVIE_TAG_PROFILE_SQL = f"""WITH {TYPED_TABLES_SQL},
c AS (SELECT movieId, tag, count(*) AS m FROM tags GROUP BY movieId, tag)
SELECT movieId, sum(m) AS tag_rows, count(*) AS distinct_tags,
       arg_min(tag, (-m, tag)) AS top_tag, max(m) AS top_tag_rows
FROM c GROUP BY movieId"""

MOVIE_SUMMARY_SQL = f"""WITH {TYPED_TABLES_SQL}, {_CURRENT},
c AS (SELECT movieId, tag, count(*) AS m FROM tags GROUP BY movieId, tag),
p AS (SELECT movieId, sum(m) AS tag_rows, arg_min(tag, (-m, tag)) AS top_tag FROM c GROUP BY movieId),
s AS (SELECT movieId, count(*) AS n, avg(rating) AS a FROM ratings GROUP BY movieId)
SELECT movieId, title, genres, coalesce(n, 0) AS rating_count, a AS avg_rating,
       coalesce(tag_rows, 0) AS tag_rows, top_tag
FROM current_movies LEFT JOIN s USING (movieId) LEFT JOIN p USING (movieId)"""

ORPHAN_RATINGS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT movieId, count(*) AS rating_count FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId"""

UNTAGGED_RATED_MOVIES_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT movieId, count(*) AS rating_count FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM tags) GROUP BY movieId"""


def genre_monthly_trend(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC month ('YYYY-MM') of the payload time: ratings and mean rating.

    Ratings are first summed per (movie, month), so a popular movie joins its
    genres with one row per month; a rating counts once in each genre of its movie.
    """
    from reelstats.plans.activity import in_time_range, utc_day

    day = utc_day()
    month = F.format_string("%04d-%02d", F.year(day), F.month(day))
    per_movie = ratings.where(in_time_range()).groupBy("movieId", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    agg = per_movie.join(genres, "movieId").groupBy("genre", "month").agg(
        F.sum("n").alias("rating_count"), F.sum("s").alias("_s")
    )
    return agg.select("genre", "month", "rating_count", (F.col("_s") / F.col("rating_count")).alias("avg_rating"))


GENRE_MONTHLY_TREND_SQL = f"""WITH {TYPED_TABLES_SQL}, {_GENRES}
SELECT genre, strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings JOIN movie_genres USING (movieId)
WHERE "timestamp" BETWEEN 0 AND 4102444799
GROUP BY 1, 2"""

MOVIE_VERSION_HISTORY_SQL = f"""WITH {TYPED_TABLES_SQL},
o AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId, record_time ORDER BY "offset" DESC, partition DESC) AS rn
  FROM movies_all WHERE movieId IS NOT NULL) WHERE rn = 1),
b AS (SELECT *, lag(title) OVER w AS t, lag(genres) OVER w AS g, row_number() OVER w AS i
      FROM o WINDOW w AS (PARTITION BY movieId ORDER BY record_time))
SELECT movieId, title, genres, record_time AS valid_from,
       lead(record_time) OVER (PARTITION BY movieId ORDER BY record_time) AS valid_to
FROM b WHERE i = 1 OR title IS DISTINCT FROM t OR genres IS DISTINCT FROM g"""

CATALOG_RECONCILIATION_SQL = f"""WITH {TYPED_TABLES_SQL}, {_CURRENT},
e AS (SELECT movieId, coalesce(title, '') AS title, coalesce(genres, '') AS genres FROM ({LOAD_MOVIES_CSV_SQL})),
c AS (SELECT movieId, coalesce(title, '') AS title, coalesce(genres, '') AS genres FROM current_movies)
SELECT movieId, 'missing_in_topic' AS status FROM (SELECT DISTINCT movieId FROM e) WHERE movieId NOT IN (SELECT movieId FROM c)
UNION ALL SELECT movieId, 'missing_in_export' FROM c WHERE movieId NOT IN (SELECT movieId FROM e)
UNION ALL SELECT movieId, 'different' FROM c
WHERE movieId IN (SELECT movieId FROM e) AND (movieId, title, genres) NOT IN (SELECT (movieId, title, genres) FROM e)"""
