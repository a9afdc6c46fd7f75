"""Rating activity: per-user and per-movie figures, time trends, late data,
exact and approximate distributions, samples and a damped ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.hashing import seeded_uniform
from reelstats.functions.payload import payload_fields, payload_text
from reelstats.operators.latest import latest_by
from reelstats.operators.pair_stats import movie_rating_sums
from reelstats.operators.ranking import ranked, top_k_per_group
from reelstats.operators.sessions import busiest_windows, sessions
from reelstats.operators.spread import join_spread
from reelstats.plans.typed import TYPED_TABLES_SQL, keep_condition, payload_sql, typed_struct
from reelstats.schemas import LAST_VALID_SECOND, RATINGS

# The ten valid rating values: half steps from 0.5 to 5.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
TYPED_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def in_time_range(column: str = "timestamp"):
    """Epoch seconds from 1970 up to the end of 2099; NULL is outside."""
    return F.col(column).between(0, LAST_VALID_SECOND)


def utc_day(column: str = "timestamp"):
    """UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(column) / 86_400).cast("int"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, mean, distinct movies, first and last payload time."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("movieId").alias("movie_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def latest_user_ratings(ratings_meta: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: greatest payload time (NULL lowest),
    then later record time, higher partition, higher offset."""
    known = ratings_meta.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    latest = latest_by(
        known,
        keys=["userId", "movieId"],
        order=["timestamp", "record_time", "partition", "offset"],
        payload=["rating"],
        count_as="rating_rows",
    )
    return latest.select("userId", "movieId", "rating", "timestamp", "rating_rows")


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movie, rating value), values compared as numbers."""
    return ratings.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("row_count"))


def invalid_rating_values(ratings: DataFrame) -> DataFrame:
    """Typed rating values outside the ten half steps, with their row counts."""
    bad = ratings.where(~F.col("rating").isin(*VALID_RATINGS))
    return bad.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of the payload time: ratings, mean and distinct raters."""
    return (
        ratings.where(in_time_range())
        .groupBy(utc_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("userId").alias("user_count"),
        )
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month ('YYYY-MM'): ratings, mean and distinct movies."""
    day = utc_day()
    month = F.format_string("%04d-%02d", F.year(day), F.month(day))
    return (
        ratings.where(in_time_range())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("movieId").alias("movie_count"),
        )
    )


def trending_movies(ratings: DataFrame, k: int = 20, days: int = 30) -> DataFrame:
    """Movies whose rating count grew most in the last ``days`` days of data compared
    with the ``days`` before; ranked by growth, recent count, movieId."""
    valid = ratings.where(in_time_range())
    span = days * 86_400
    end = F.coalesce(valid.agg(F.max("timestamp")).scalar(), F.lit(0))
    t = F.col("timestamp")
    recent = (t > end - span) & (t <= end)
    previous = (t > end - 2 * span) & (t <= end - span)
    counts = valid.where(recent | previous).groupBy("movieId").agg(
        F.count_if(recent).alias("recent_count"), F.count_if(previous).alias("previous_count")
    )
    counts = counts.where(F.col("recent_count") > 0).withColumn(
        "growth", F.col("recent_count") - F.col("previous_count")
    )
    order = [F.col("growth").desc(), F.col("recent_count").desc(), F.col("movieId").asc()]
    return ranked(counts, k, order).select(
        "rank", "movieId", "recent_count", "previous_count", "growth"
    )


def rating_drift(ratings: DataFrame, split: int = 1_650_000_000, min_rows: int = 10) -> DataFrame:
    """Per movie with at least ``min_rows`` ratings on each side of ``split``: the
    mean before, the mean after and the change."""
    t = F.col("timestamp")
    r = F.col("rating")
    agg = ratings.where(in_time_range()).groupBy("movieId").agg(
        F.count_if(t < split).alias("count_before"),
        F.avg(F.when(t < split, r)).alias("avg_before"),
        F.count_if(t >= split).alias("count_after"),
        F.avg(F.when(t >= split, r)).alias("avg_after"),
    )
    return agg.where(
        (F.col("count_before") >= min_rows) & (F.col("count_after") >= min_rows)
    ).select(
        "movieId", "count_before", "avg_before", "count_after", "avg_after",
        (F.col("avg_after") - F.col("avg_before")).alias("delta"),
    )


def late_ratings(ratings_meta: DataFrame, max_delay: int = 86_400) -> DataFrame:
    """Kept rating messages published more than ``max_delay`` seconds after their
    payload time (record time truncated to whole seconds)."""
    published = F.unix_seconds(F.col("record_time"))
    delay = F.try_subtract(published, F.col("timestamp"))  # a payload time may be any 64-bit number
    return ratings_meta.where(F.col("timestamp") < published - max_delay).select(
        "partition", "offset", "userId", "movieId", "rating",
        F.col("timestamp").alias("event_time"), "record_time", delay.alias("delay_seconds"),
    )


def median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Exact median per movie (mean of the two middle values for an even count).

    Works on the per-movie value histogram, whose size is the number of
    distinct rating values, so a movie with millions of ratings costs a few
    rows in its window.
    """
    from pyspark.sql import Window

    hist = movie_rating_histogram(ratings)
    w = Window.partitionBy("movieId").orderBy("rating")
    hist = hist.withColumn(
        "upto", F.sum("row_count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("row_count").over(Window.partitionBy("movieId")))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    agg = hist.groupBy("movieId").agg(
        F.max("n").alias("rating_count"),
        F.min(F.when(F.col("upto") >= lo_pos, F.col("rating"))).alias("lo"),
        F.min(F.when(F.col("upto") >= hi_pos, F.col("rating"))).alias("hi"),
    )
    return agg.select(
        "movieId", ((F.col("lo") + F.col("hi")) / 2).alias("median_rating"), "rating_count"
    )


def approx_distinct_raters(ratings: DataFrame, lg_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL raters per movie, from sketches of at most
    2^``lg_size`` registers that stay small for movies with few raters."""
    return ratings.groupBy("movieId").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(lg_size))), F.lit(0)).cast("double").alias("approx_users")
    )


def approx_median_rating(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """A rating value of each movie whose rank is within ``n / accuracy`` of the middle,
    from a bounded-size quantile summary per movie; the count is exact."""
    return ratings.groupBy("movieId").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("rating_count"),
    )


def approx_top_tags(tags: DataFrame, k: int = 20, tracked: int = 20_000) -> DataFrame:
    """The ``k`` most used exact tag texts with their row counts, in bounded memory.

    Each task counts at most ``tracked`` tags at a time, which keeps the error
    of a count below a thousandth of the rows.
    """
    found = tags.agg(F.expr(f"approx_top_k(tag, {5 * k}, {tracked})").alias("top"))
    counts = found.select(F.inline("top")).select(F.col("item").alias("tag"), F.col("count").alias("approx_count"))
    order = [F.col("approx_count").desc(), F.col("tag").asc()]
    return ranked(counts, k, order).select(
        F.col("rank").cast("int").alias("rank"), "tag", "approx_count"
    )


def sample_ratings(ratings_meta: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each typed row kept with probability ``fraction``, decided by
    a hash of the seed and the message's (partition, offset)."""
    u = seeded_uniform(seed, F.col("partition"), F.col("offset"))
    return ratings_meta.where(u < fraction).select("partition", "offset", *TYPED_COLUMNS)


def stratified_sample_ratings(ratings_meta: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Per movie, ``min(k, n)`` rows drawn uniformly without replacement: the rows with
    the ``k`` smallest seeded hashes, so any partitioning gives the same sample."""
    u = seeded_uniform(seed, F.col("partition"), F.col("offset"))
    keyed = ratings_meta.withColumn("_u", u)
    picked = top_k_per_group(
        keyed, ["movieId"], k, [F.col("_u"), F.col("partition"), F.col("offset")], "_rank"
    )
    return picked.select("partition", "offset", *TYPED_COLUMNS)


def top_movies_damped(ratings: DataFrame, k: int = 10, damping: float = 10.0) -> DataFrame:
    """Movies ranked by ``(C*m + s) / (C + n)``: the mean pulled toward the overall
    mean ``m`` by ``C`` virtual ratings; valid ratings (0.5..5) only."""
    valid = ratings.where(F.col("rating").between(0.5, 5.0))
    mean = F.coalesce(valid.agg(F.avg("rating")).scalar(), F.lit(0.0))
    sums = movie_rating_sums(valid)
    scored = sums.select(
        "movieId",
        F.col("n").alias("rating_count"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
        ((F.lit(damping) * mean + F.col("s")) / (F.lit(damping) + F.col("n"))).alias("score"),
    )
    order = [F.col("score").desc(), F.col("movieId").asc()]
    return ranked(scored, k, order).select("rank", "movieId", "rating_count", "avg_rating", "score")


def user_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Rating sessions per user separated by more than ``gap`` seconds of silence."""
    valid = ratings.where(F.col("userId").isNotNull() & in_time_range())
    return sessions(valid, gap).select("userId", "session_start", "session_end", "rating_count")


def burst_raters(ratings: DataFrame, width: int = 3600, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` ratings inside one ``width``-second window."""
    valid = ratings.where(F.col("userId").isNotNull() & in_time_range())
    best = busiest_windows(valid, width)
    return best.where(F.col("max_count") > threshold).select(
        "userId", F.col("max_count").alias("max_hour_count"), "window_start"
    )


def ratings_with_client(raw_ratings: DataFrame) -> DataFrame:
    """Typed ratings with the payload's optional ``client`` field, NULL where absent.

    Typing and keep rules are those of the ratings parser.
    """
    schema = T.StructType([*RATINGS.text_schema.fields, T.StructField("client", T.StringType())])
    fields = raw_ratings.select(payload_fields(payload_text(F.col("value")), schema).alias("_f"))
    typed = fields.select(F.col("_f.client").alias("client"), F.inline(F.array(typed_struct(F.col("_f"), RATINGS))))
    return typed.where(keep_condition(RATINGS))


def ratings_by_client(ratings: DataFrame) -> DataFrame:
    """Per client application (NULL when absent): kept ratings, mean rating and distinct raters.

    Compares how the apps' users rate and shows how much arrives through
    bulk imports.
    """
    return ratings.groupBy("client").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("userId").alias("user_count"),
    )


def client_version_adoption(ratings: DataFrame) -> DataFrame:
    """Per UTC month and client version: ratings, and their share of the month's ratings that name a client."""
    day = utc_day()
    month = F.format_string("%04d-%02d", F.year(day), F.month(day)).alias("month")
    named = ratings.where(in_time_range() & F.col("client").isNotNull())
    counts = named.groupBy(month, "client").agg(F.count(F.lit(1)).alias("rating_count"))
    total = F.sum("rating_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("rating_count") / total)


def user_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Per cohort (users whose first rating fell in one UTC month) and later month: users who rated again.

    Users are reduced to their set of months, at most some 1,500 each, before
    anything is counted.
    """
    day = utc_day()
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    seen = ratings.where(F.col("userId").isNotNull() & in_time_range()).select("userId", month)
    users = seen.groupBy("userId").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = users.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # All of a cohort's users rate in its first month.
    size = F.max("active_users").over(Window.partitionBy("first"))
    return active.withColumn("cohort_users", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("month_number"),
        "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def rater_agreement(latest: DataFrame, min_movies: int = 10) -> DataFrame:
    """Per user with more than ``min_movies`` shared movies: correlation of their ratings with everyone else's means.

    ``latest`` has one row per user and movie. The correlation is NULL where
    either side never varies.
    """
    valid = latest.where(F.col("rating").between(0.5, 5.0)).select("userId", "movieId", "rating")
    movies = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).where(F.col("n") > 1)
    both = join_spread(valid, movies, ["movieId"]).select(
        "userId", "rating", ((F.col("s") - F.col("rating")) / (F.col("n") - 1)).alias("others_mean")
    )
    varies = (F.min("rating") < F.max("rating")) & (F.min("others_mean") < F.max("others_mean"))
    spread = F.stddev_pop("rating") * F.stddev_pop("others_mean")
    return both.groupBy("userId").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.when(varies, F.covar_pop("rating", "others_mean") / spread).alias("agreement"),
    ).where(F.col("movie_count") > min_movies)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VALID_TS = '"timestamp" BETWEEN 0 AND 4102444799'

USER_RATING_STATS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT userId, count(*) AS rating_count, avg(rating) AS avg_rating,
       count(DISTINCT movieId) AS movie_count, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM ratings WHERE userId IS NOT NULL GROUP BY userId"""

LATEST_USER_RATINGS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT userId, movieId, rating, "timestamp", rating_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
            ORDER BY "timestamp" DESC NULLS LAST, record_time DESC, partition DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS rating_rows
  FROM ratings_meta WHERE userId IS NOT NULL) WHERE rn = 1"""

MOVIE_RATING_HISTOGRAM_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT movieId, rating, count(*) AS row_count FROM ratings GROUP BY movieId, rating"""

INVALID_RATING_VALUES_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT rating, count(*) AS row_count FROM ratings
WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY rating"""

DAILY_RATING_COUNTS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rating_count,
       avg(rating) AS avg_rating, count(DISTINCT userId) AS user_count
FROM ratings WHERE {_VALID_TS} GROUP BY 1"""

MONTHLY_RATING_TREND_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rating_count,
       avg(rating) AS avg_rating, count(DISTINCT movieId) AS movie_count
FROM ratings WHERE {_VALID_TS} GROUP BY 1"""

TRENDING_MOVIES_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT * FROM ratings WHERE {_VALID_TS}),
e AS (SELECT max("timestamp") AS t FROM v),
c AS (SELECT movieId,
             count(*) FILTER (WHERE "timestamp" > t - 2592000 AND "timestamp" <= t) AS recent_count,
             count(*) FILTER (WHERE "timestamp" > t - 5184000 AND "timestamp" <= t - 2592000) AS previous_count
      FROM v, e GROUP BY movieId)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY recent_count - previous_count DESC, recent_count DESC, movieId) AS rank,
         movieId, recent_count, previous_count, recent_count - previous_count AS growth
  FROM c WHERE recent_count > 0) WHERE rank <= 20"""

RATING_DRIFT_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT * FROM (
  SELECT movieId,
         count(*) FILTER (WHERE "timestamp" < 1650000000) AS count_before,
         avg(rating) FILTER (WHERE "timestamp" < 1650000000) AS avg_before,
         count(*) FILTER (WHERE "timestamp" >= 1650000000) AS count_after,
         avg(rating) FILTER (WHERE "timestamp" >= 1650000000) AS avg_after,
         avg(rating) FILTER (WHERE "timestamp" >= 1650000000)
           - avg(rating) FILTER (WHERE "timestamp" < 1650000000) AS delta
  FROM ratings WHERE {_VALID_TS} GROUP BY movieId)
WHERE count_before >= 10 AND count_after >= 10"""

LATE_RATINGS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT partition, "offset", userId, movieId, rating, "timestamp" AS event_time, record_time,
       CAST(floor(epoch(record_time)) AS BIGINT) - "timestamp" AS delay_seconds
FROM ratings_meta
WHERE "timestamp" IS NOT NULL AND CAST(floor(epoch(record_time)) AS BIGINT) - "timestamp" > 86400"""

MEDIAN_RATING_PER_MOVIE_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT movieId, median(rating) AS median_rating, count(*) AS rating_count
FROM ratings GROUP BY movieId"""

TOP_MOVIES_DAMPED_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5),
m AS (SELECT avg(rating) AS mu FROM v),
s AS (SELECT movieId, count(*) AS n, sum(rating) AS total FROM v GROUP BY movieId)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY (10 * mu + total) / (10 + n) DESC, movieId) AS rank,
         movieId, n AS rating_count, total / n AS avg_rating, (10 * mu + total) / (10 + n) AS score
  FROM s, m) WHERE rank <= 10"""

USER_SESSIONS_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT userId, "timestamp" AS t, count(*) AS c FROM ratings
      WHERE userId IS NOT NULL AND {_VALID_TS} GROUP BY userId, "timestamp"),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY userId ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY userId ORDER BY t) > 1800 THEN 1 ELSE 0 END AS s FROM v),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId, min(t) AS session_start, max(t) AS session_end, sum(c) AS rating_count
FROM n GROUP BY userId, sid"""

BURST_RATERS_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT userId, "timestamp" AS t FROM ratings WHERE userId IS NOT NULL AND {_VALID_TS}),
w AS (SELECT userId, t, count(*) OVER (PARTITION BY userId ORDER BY t
                                        RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n FROM v)
SELECT userId, max(n) AS max_hour_count, min(t) FILTER (WHERE n = mx) AS window_start
FROM (SELECT *, max(n) OVER (PARTITION BY userId) AS mx FROM w)
GROUP BY userId HAVING max(n) > 100"""


RATINGS_BY_CLIENT_SQL = f"""WITH {TYPED_TABLES_SQL},
c AS (SELECT partition, "offset", json_extract_string(j, '$.client') AS client
      FROM {payload_sql('rating_messages')})
SELECT client, count(*) AS rating_count, avg(rating) AS avg_rating, count(DISTINCT userId) AS user_count
FROM ratings_meta JOIN c USING (partition, "offset") GROUP BY client"""

CLIENT_VERSION_ADOPTION_SQL = f"""WITH {TYPED_TABLES_SQL},
c AS (SELECT partition, "offset", json_extract_string(j, '$.client') AS client
      FROM {payload_sql('rating_messages')}),
v AS (SELECT strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m') AS month, client
      FROM ratings_meta JOIN c USING (partition, "offset") WHERE client IS NOT NULL AND {_VALID_TS})
SELECT month, client, count(*) AS rating_count,
       count(*) / (SELECT count(*) FROM v w WHERE w.month = v.month) AS share
FROM v GROUP BY month, client"""

USER_RETENTION_COHORTS_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT DISTINCT userId, date_trunc('month', to_timestamp("timestamp") AT TIME ZONE 'UTC') AS m
      FROM ratings WHERE userId IS NOT NULL AND {_VALID_TS}),
f AS (SELECT userId, min(m) AS c FROM v GROUP BY userId),
n AS (SELECT c, count(*) AS cohort_users FROM f GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort, date_diff('month', c, m) AS month_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM v JOIN f USING (userId) JOIN n USING (c) GROUP BY c, m, cohort_users"""

RATER_AGREEMENT_SQL = f"""WITH {TYPED_TABLES_SQL},
latest AS (
  SELECT userId, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
              ORDER BY "timestamp" DESC NULLS LAST, record_time DESC, partition DESC, "offset" DESC) AS rn
    FROM ratings_meta WHERE userId IS NOT NULL) WHERE rn = 1 AND rating BETWEEN 0.5 AND 5),
o AS (SELECT a.userId, a.movieId, any_value(a.rating) AS rating, avg(b.rating) AS others_mean
      FROM latest a JOIN latest b ON a.movieId = b.movieId AND a.userId <> b.userId GROUP BY 1, 2)
SELECT userId, count(*) AS movie_count,
       CASE WHEN min(rating) < max(rating) AND min(others_mean) < max(others_mean)
            THEN corr(rating, others_mean) END AS agreement
FROM o GROUP BY userId HAVING count(*) > 10"""
