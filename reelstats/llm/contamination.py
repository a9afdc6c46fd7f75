"""Benchmark items that occur inside training documents, by MinHash containment and an exact check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text_columns import let, shingle_hashes, words
from reelstats.runtime import materialize

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
MAX_SKETCH = 16


def _shingles(text: Column, sizes: list[int]) -> Column:
    return let(words(F.lower(text)), lambda w: F.concat(*(shingle_hashes(w, size) for size in sizes)))


def _item_shingles(tokens: Column) -> Column:
    """Hashes of all five-word shingles of an item, or of all its words at once if they are fewer."""
    found = shingle_hashes(tokens, SHINGLE_WORDS)
    for size in range(1, SHINGLE_WORDS):
        found = F.when(F.size(tokens) == size, shingle_hashes(tokens, size)).otherwise(found)
    return F.array_sort(F.array_distinct(found))


def item_sketches(items: DataFrame) -> DataFrame:
    """(item_id, shingle, need): the smallest shingle hashes of each item, and how many a document must have.

    Items are partitioned by size: one of 2^k or more shingles has 2^k of
    them in its sketch, ``MAX_SKETCH`` at most. A document that contains four
    fifths of an item has as large a share of its sketch on average, so that
    asking for a third misses one in many thousands.
    """
    size = F.least(F.pow(F.lit(2), F.floor(F.log2("n_shingles"))), F.lit(MAX_SKETCH)).cast("int")
    chosen = items.select("item_id", F.slice("shingles", F.lit(1), size).alias("sketch"))
    return chosen.select("item_id", F.ceil(F.size("sketch") / 3).alias("need"), F.explode("sketch").alias("shingle"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, percent: int = CONTAINMENT_PERCENT, least_words: int = 1
) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) for items of which a document holds ``percent`` or more.

    ``docs`` has (doc_id, text, ...), ``benchmark`` (item_id, text, ...). An
    item's size is its number of distinct lower-case five-word shingles; an
    item of fewer words is one shingle as a whole, and left out if it has
    fewer than ``least_words``. Null and blank texts have no shingle and match
    nothing. Repeated rows give one result. Items' hashes are joined by whichever way their measured
    size allows: Spark sends a small table to all tasks and shuffles a large
    one.
    """
    tokens = words(F.lower("text"))
    shingles = let(tokens, lambda w: F.struct(F.least(F.size(w), F.lit(SHINGLE_WORDS)).alias("words"), _item_shingles(w).alias("shingles")))
    items = benchmark.select("item_id", shingles.alias("s")).select("item_id", "s.*").where(F.col("words") >= max(least_words, 1))
    items = materialize(items.withColumn("n_shingles", F.size("shingles").cast("long")).distinct(), "benchmark-items")
    # At most five sizes; texts are cut into shingles of those that items have.
    sizes = sorted(row.words for row in items.select("words").distinct().collect()) or [SHINGLE_WORDS]
    sketches = materialize(item_sketches(items), "benchmark-sketches")
    in_docs = docs.select("doc_id", F.explode(_shingles(F.col("text"), sizes)).alias("shingle"))
    hits = in_docs.join(sketches, "shingle").groupBy("doc_id", "item_id", "need").agg(F.count_distinct("shingle").alias("hits"))
    likely = materialize(hits.where("hits >= need").select("doc_id", "item_id"), "contamination")
    texts = docs.select("doc_id", "text").join(likely.select("doc_id").distinct(), "doc_id", "left_semi")
    wanted = likely.join(items, "item_id").select("doc_id", "item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    held = texts.select("doc_id", F.explode(F.array_distinct(_shingles(F.col("text"), sizes))).alias("shingle")).distinct()
    shared = wanted.join(held, ["doc_id", "shingle"]).groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
    return shared.where(100 * F.col("n_shared") >= percent * F.col("n_shingles")).select("doc_id", "item_id", "n_shared", "n_shingles")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
