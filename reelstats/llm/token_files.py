"""Token ids of a corpus as compressed files in document order, and their reader.

A folder holds ``codebook`` (the code length of every id) and ``ids``: Parquet
files whose rows, in ascending doc_id, carry a document's ids as one
independent, byte-aligned Huffman bit string with checkpoints into it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats.llm.huffman import IdCoder, code_lengths
from reelstats.llm.tokens import binary_array, binary_values, tokenize
from reelstats.runtime import fresh_dir, materialize

END_ID = 2
SHARD_BITS = 33  # monotonically_increasing_id keeps a row's partition above these


def count_ids(tokens: DataFrame, dtype: str) -> np.ndarray:
    """Occurrences of each id in the whole table: at most one row for each id and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            part = np.bincount(binary_values(batch.column("ids"), dtype)[1], minlength=len(total))
            part[: len(total)] += total
            total = part
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text, ...) below the new folder ``path``, in ascending doc_id.

    Null texts count as empty and hold the end id alone; null doc_ids come
    first; rows that share a doc_id are all written, in any order among them.
    """
    spark = docs.sparkSession
    tokens, dtype = tokenize(docs, end_id, tokenizer)
    tokens = materialize(tokens.select("doc_id", "n_tokens", "ids"), "token-ids")
    lengths = code_lengths(count_ids(tokens, dtype))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 100 * shards)).first()[0]
    cuts = np.unique(np.array(cuts or [], object))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = IdCoder(lengths)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                offsets, ids = binary_values(rows.column("ids"), dtype)
                ends, data, marks, checkpoints = coder.encode(ids, offsets)
                keys = rows.column("doc_id").to_pylist()
                yield pa.record_batch({
                    "shard": pa.array([0 if k is None else int(np.searchsorted(cuts, k)) for k in keys], pa.int32()),
                    "doc_id": rows.column("doc_id"),
                    "n_tokens": rows.column("n_tokens"),
                    "checkpoints": binary_array(marks, checkpoints),
                    "bits": binary_array(ends, data),
                })

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    coded = tokens.mapInArrow(encode, f"shard int, doc_id {id_type}, n_tokens long, checkpoints binary, bits binary")
    (
        coded.repartitionById(shards, "shard")
        .sortWithinPartitions("doc_id")
        .select(F.monotonically_increasing_id().alias("position"), "doc_id", "n_tokens", "checkpoints", "bits")
        .write.parquet(f"{path}/ids")
    )


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """(doc_id, position, n_tokens, ids, ids_crc32) of every document below ``path``.

    ``ids`` are little-endian unsigned 32-bit integers, left out where only
    their checksum is wanted; ``position`` ascends in file order.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first()["lengths"], np.uint8)
    files = spark.read.parquet(f"{path}/ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = IdCoder(lengths)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                byte_offsets, data = binary_values(rows.column("bits"), "u1")
                sizes = rows.column("n_tokens").to_numpy()
                ids = coder.decode(data, byte_offsets, sizes, binary_values(rows.column("checkpoints"), "<u4")[1]).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(sizes)])
                out = {"doc_id": rows.column("doc_id"), "position": rows.column("position"), "n_tokens": rows.column("n_tokens")}
                if not digest_only:
                    out["ids"] = binary_array(ends, ids)
                out["ids_crc32"] = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
                yield pa.record_batch(out)

    id_type = files.schema["doc_id"].dataType.simpleString()
    ids = "" if digest_only else "ids binary, "
    return files.mapInArrow(decode, f"doc_id {id_type}, position long, n_tokens long, {ids}ids_crc32 long")


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each, in file order.

    Sums run within a shard of the files; only one total a shard is summed over all.
    """
    rows = rows.withColumn("shard", F.shiftright("position", SHARD_BITS))
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    inner = W.partitionBy("shard").orderBy("position").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)) + F.col("shard_start")
    return rows.join(F.broadcast(totals), "shard").withColumn("start", start).drop("shard", "shard_start")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids to compressed files; report each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path)
    found = materialize(read_token_files(spark, path, digest_only=True), "token-digests")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
