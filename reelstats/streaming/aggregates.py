"""Running aggregates over rating, movie and tag streams.

Each job keeps per-key sums in Spark's state store (checkpointed, so a
restart resumes with the same state). The running movie statistics emit
the keys a micro-batch changed (update mode), which alone are written; the two-stream reports read the complete state after each
micro-batch and compute the report from it. The state has one row per
movie or per (movie, tag) or (movie, title), never one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.pair_stats import pair_stats_by_tag
from reelstats.operators.ranking import top_k
from reelstats.plans.typed import parse_movies, parse_ratings, parse_tags
from reelstats.sources import snapshots
from reelstats.sources.topics import TopicSource
from reelstats.streaming.runner import run_batches
from reelstats.streaming.state import KeyedTable

MOVIE_SUMS = T.StructType(
    [
        T.StructField("movieId", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.DoubleType()),
    ]
)
# Per movie: kind 'r' holds rating count and sum; kind 'm' holds the number of
# catalog rows with a given title; kind 't' the number of rows of a given tag.
MOVIE_FACTS = T.StructType(
    [
        T.StructField("movieId", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.DoubleType()),
    ]
)


def _rating_facts(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        "movieId", F.lit("r").alias("kind"), F.lit(None).cast("string").alias("label"),
        F.lit(1).cast("bigint").alias("n"), F.col("rating").alias("s"),
    )


def _label_facts(rows: DataFrame, kind: str, column: str) -> DataFrame:
    return rows.select(
        "movieId", F.lit(kind).alias("kind"), F.col(column).alias("label"),
        F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("double").alias("s"),
    )


def _summed(facts: DataFrame) -> DataFrame:
    return facts.groupBy("movieId", "kind", "label").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )


def movie_stats_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "movieId", F.col("n").alias("rating_count"), (F.col("s") / F.col("n")).alias("avg_rating")
    )


def top_movies_from_facts(facts: DataFrame, k: int = 5, min_count: int = 10) -> DataFrame:
    """top_movies from the per-movie facts table: one output row per catalog row."""
    stats = facts.where(F.col("kind") == "r").select(
        "movieId", F.col("n").alias("rating_count"), (F.col("s") / F.col("n")).alias("avg_rating")
    ).where(F.col("rating_count") > min_count)
    mean = F.col("avg_rating").desc()
    leaders = top_k(stats, k, [mean, F.col("movieId").asc()])
    titles = facts.where(F.col("kind") == "m").select(
        "movieId", F.col("label").alias("title"), F.col("n").alias("copies")
    )
    titles = titles.join(F.broadcast(leaders.select("movieId")), "movieId", "left_semi")
    titles = titles.select("movieId", "title", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_one"))
    titled = leaders.join(titles.drop("_one"), "movieId", "left")
    return top_k(titled, k, [mean, F.col("movieId").asc(), F.col("title").asc_nulls_first()]).select(
        "movieId", "title", "rating_count", "avg_rating"
    )


def worst_tags_from_facts(facts: DataFrame, k: int = 5, min_count: int = 10) -> DataFrame:
    """worst_tags from the per-movie facts table, by the pair formulas."""
    r = facts.where(F.col("kind") == "r").select("movieId", "n", "s")
    t = facts.where(F.col("kind") == "t").select("movieId", F.col("label").alias("tag"), F.col("n").alias("m"))
    stats = pair_stats_by_tag(t.join(r, "movieId")).where(F.col("rating_count") > min_count)
    return top_k(stats, k, [F.col("avg_rating").asc(), F.col("tag").asc()])


def start_movie_stats(spark: SparkSession, ratings: TopicSource, table_path: str, checkpoint: str,
                      available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Running rating count and sum per movie, merged into ``table_path``."""
    typed = parse_ratings(ratings.read_stream(spark, max_per_trigger))
    sums = typed.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_path, MOVIE_SUMS, ["movieId"]).apply(batch)

    return run_batches(sums, merge, checkpoint, "update", available_now)


def read_movie_stats(spark: SparkSession, table_path: str) -> DataFrame:
    return movie_stats_from_sums(KeyedTable(spark, table_path, MOVIE_SUMS, ["movieId"]).read())


def _facts_query(facts: DataFrame, result_path: str, checkpoint: str, report,
                 available_now: bool) -> StreamingQuery:
    """Sum the facts per (movie, kind, label) in the state store and, after every
    micro-batch, compute the report from the complete state and write it to
    ``result_path/batch=<id>`` (a replayed batch rewrites its own folder)."""

    def publish(state: DataFrame, batch_id: int) -> None:
        state = state.persist()  # the report uses it more than once
        report(state).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")
        state.unpersist()

    return run_batches(_summed(facts), publish, checkpoint, "complete", available_now)


def start_top_movies(spark: SparkSession, ratings: TopicSource, movies: TopicSource, result_path: str,
                     checkpoint: str, k: int = 5, min_count: int = 10,
                     available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep top_movies current over the ratings and movies streams; after each
    micro-batch the report over everything read so far is written to
    ``result_path/batch=<id>``. A movie message arriving after its ratings
    still supplies the title."""
    facts = _rating_facts(parse_ratings(ratings.read_stream(spark, max_per_trigger), fields=("movieId", "rating")))
    facts = facts.unionByName(
        _label_facts(parse_movies(movies.read_stream(spark, max_per_trigger), fields=("movieId", "title")), "m", "title")
    )
    return _facts_query(facts, result_path, checkpoint, lambda t: top_movies_from_facts(t, k, min_count),
                        available_now)


def start_worst_tags(spark: SparkSession, ratings: TopicSource, tags: TopicSource, result_path: str,
                     checkpoint: str, k: int = 5, min_count: int = 10,
                     available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep worst_tags current over the ratings and tags streams: every rating pairs
    with every tag row of its movie whichever arrives first, with no time limit."""
    facts = _rating_facts(parse_ratings(ratings.read_stream(spark, max_per_trigger), fields=("movieId", "rating")))
    facts = facts.unionByName(
        _label_facts(parse_tags(tags.read_stream(spark, max_per_trigger), fields=("movieId", "tag")), "t", "tag")
    )
    return _facts_query(facts, result_path, checkpoint, lambda t: worst_tags_from_facts(t, k, min_count),
                        available_now)


def latest_result(spark: SparkSession, result_path: str, schema: T.StructType) -> DataFrame:
    """The report written by the latest committed micro-batch (only that folder is read)."""
    batches = snapshots.complete_folders(spark, result_path, "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{result_path}/batch={batches[-1]}")
