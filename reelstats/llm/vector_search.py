"""Exact nearest vectors by inner product, from an index of postings in order of their impact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.vectors import is_complete, whole_numbers

SCALE = 1024
LEVELS = 16  # steps above and below zero that components are quantised to
WAVES = 4  # parts of a query's postings, after each of which it may stop
BLOCK_CELLS = 1 << 23  # components that one task indexes at a time
LEAST_ROWS = 8192  # of a block, where the table is small


class ImpactIndex:
    """Postings of whole-number vectors, in segments of one dimension and quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rows, self.dims = vectors.shape
        self.step = max(1, -(-int(np.abs(vectors).max(initial=0)) // LEVELS))
        level = -(-vectors.T // self.step) + LEVELS
        segment = (np.arange(self.dims)[:, None] * (2 * LEVELS + 1) + level).ravel().astype(np.int32)
        order = np.argsort(segment, kind="stable")
        self.postings = order % max(rows, 1)
        self.ends = np.searchsorted(segment[order], np.arange(self.dims * (2 * LEVELS + 1) + 1))

    def plan(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """(segments, impacts, left, base): segments by falling impact, and what a vector may still gain after each.

        An impact is the most that a posting adds to the score, above the
        dimension's lowest segment. So ``base`` and a vector's impacts add up
        to its score or more.
        """
        level = np.arange(-LEVELS, LEVELS + 1)
        falls = query[:, None] < 0  # where low values add most; their segments are taken from the other end
        segments = np.arange(self.dims)[:, None] * len(level) + LEVELS + np.where(falls, -level, level)
        most = np.abs(query[:, None]) * (np.where(falls, level + 1, level) * float(self.step))
        filled = self.ends[segments + 1] > self.ends[segments]
        lowest = np.where(filled, most, np.inf).min(axis=1, keepdims=True)
        impacts = np.where(filled, most - lowest, 0)
        below = np.maximum.accumulate(impacts, axis=1)
        following = np.concatenate([np.zeros((self.dims, 1)), below[:, :-1]], axis=1)
        used = np.flatnonzero(impacts.ravel())
        used = used[np.argsort(-impacts.ravel()[used], kind="stable")]
        left = below[:, -1].sum() - np.cumsum((impacts - following).ravel()[used])
        return segments.ravel()[used], impacts.ravel()[used], left, lowest.sum()

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` highest inner products among vectors with another id than ``own``."""
        possible = np.flatnonzero(self.ids != own)
        if len(possible) > k and self.dims:
            possible = self.possible_members(query, possible, k)
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]

    def possible_members(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """The ``rows`` that are not proven to lie below the ``k`` highest scores, from as few segments as that takes."""
        segments, impacts, left, base = self.plan(query)
        starts, sizes = self.ends[segments], self.ends[segments + 1] - self.ends[segments]
        reached = np.full(len(self.ids), base)
        rounding = 1e-9 * np.abs(query).sum() * float(self.step * LEVELS)  # of sums of very large numbers
        cuts = np.searchsorted(np.cumsum(sizes), np.linspace(0, sizes.sum(), WAVES + 1)[1:]) + 1
        done, least = 0, -np.inf
        for stop in np.minimum(cuts, len(segments)) if len(segments) else []:
            parts = [self.postings[a : a + n] for a, n in zip(starts[done:stop].tolist(), sizes[done:stop].tolist())]
            if parts:
                reached += np.bincount(np.concatenate(parts), np.repeat(impacts[done:stop], sizes[done:stop]), len(reached))
            done = stop
            # Exact scores of the likeliest set a limit that members must reach.
            likely = rows[np.argpartition(-reached[rows], min(4 * k, len(rows) - 1))[: 4 * k]]
            least = max(least, np.partition(self.vectors[likely] @ query, -k)[-k])
            rows = rows[reached[rows] + left[done - 1] + rounding >= least]
            if len(rows) <= max(8 * k, len(reached) // 64):
                break
        return rows


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int, column: str = "embedding", scale: int = SCALE, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each query with all other vectors.

    ``is_query`` chooses queries among the rows of ``vectors`` (vec_id,
    ``column``, ...). Components become ``floor(scale * x)`` and scores are
    exact; ties go to the smaller vec_id, and a query has fewer rows where
    there are fewer vectors. Rows are indexed in blocks, each of which meets
    every query.

    Rows without a vec_id take no part, nor do vectors that are null or hold
    null, NaN or infinite components. A shorter vector ends in zeros. Repeated
    rows are candidates one by one but ask only once; a query skips every row
    with its own vec_id. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_complete(F.col(column)) & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"), is_query.alias("asks"))
    n, dims = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    spread = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // LEAST_ROWS))
    blocks = max(1, spread, -(-n * dims // block_cells))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, index = [], [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            values, own = whole_numbers(batch.column("vector"), scale, dims), batch.column("vec_id").to_numpy()
            ids.append(own[~asks])
            held.append(values[~asks])
            if not asks.any():
                continue
            index = index or ImpactIndex(np.concatenate(ids), np.concatenate(held))
            texts = batch.column("query").filter(pa.array(asks))
            found = [index.search(q, i, k) for q, i in zip(values[asks], own[asks])]
            sizes = [len(x) for x, _ in found]
            yield pa.record_batch({
                "query": texts.take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                "query_id": np.repeat(own[asks], sizes),
                "vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found]),
            })

    dealt = rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(None).cast("long").alias("query"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block"))
    queries = rows.where("asks").withColumn("query", F.xxhash64("vec_id", "vector")).dropDuplicates(["vec_id", "query"])
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # A partition is one block: its rows come first, then all queries.
    met = dealt.union(queries.select(dealt.columns)).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
    found = met.mapInArrow(search, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)
