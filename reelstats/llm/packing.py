"""Packing of whole corpora into training sequences of fixed length with hardly any padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats.llm.bin_slack import plan_sequences
from reelstats.llm.tokens import binary_array, binary_values, tokenize
from reelstats.runtime import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1


def _numbered(rows: DataFrame, group: str, amount) -> DataFrame:
    """Add ``rank``: the sum of ``amount`` over earlier rows of the same ``group``, in (part, row) order.

    Sums run within a part of the token table and then over one total a part,
    so that a length shared by very many documents stays spread out.
    """
    inner = W.partitionBy(group, "part").orderBy("row").rowsBetween(W.unboundedPreceding, -1)
    over = W.partitionBy(group).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    totals = rows.groupBy(group, "part").agg(F.sum(amount).alias("total"))
    totals = totals.select(group, "part", F.coalesce(F.sum("total").over(over), F.lit(0)).alias("before"))
    rank = F.coalesce(F.sum(amount).over(inner), F.lit(0)) + F.col("before")
    return rows.join(totals, [group, "part"]).withColumn("rank", rank).drop("before")


def place_documents(sizes: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(part, row, pieces) for documents of ``n_tokens`` each: where every token goes.

    ``pieces`` lists (start, length, sequence_id, offset). Full windows of a
    long document are sequences of their own; its tail, shorter than
    ``capacity``, is packed with others by minimum bin slack. The histogram of
    tails has at most ``capacity`` - 1 rows and so has the driver.
    """
    rows = sizes.select("part", "row", "n_tokens", (F.col("n_tokens") % capacity).alias("tail"))
    rows = rows.withColumn("full", F.floor(F.col("n_tokens") / capacity))
    histogram = {r["tail"]: r["count"] for r in rows.groupBy("tail").count().collect()}
    placements, sequences = plan_sequences(histogram, capacity)
    schema = "tail long, first long, last long, start long, length long, sequence_id long, offset long"
    plan = sizes.sparkSession.createDataFrame(placements, schema)
    tails = _numbered(rows.where("tail > 0"), "tail", F.lit(1))
    packed = tails.join(F.broadcast(plan), "tail").where("rank >= first AND rank < last").select(
        "part", "row",
        (F.col("full") * capacity + F.col("start")).alias("start"), "length",
        (F.col("sequence_id") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )
    whole = _numbered(rows.where("full > 0").withColumn("all", F.lit(0)), "all", F.col("full"))
    whole = whole.select("part", "row", "rank", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("nth")).select(
        "part", "row",
        (F.col("nth") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"),
        (F.col("rank") + F.col("nth") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    piece = F.struct("start", "length", "sequence_id", "offset")
    return packed.unionByName(whole).groupBy("part", "row").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, tokenizer: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text, ...) packed into sequences of at most ``capacity`` ids.

    Returns (doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id,
    offset): every id of a document, with ``end_id`` after its text, lies in
    exactly one piece, and the pieces of a sequence lie one after another
    from 0. ``ids`` are little-endian unsigned 32-bit integers, left out on
    request. A null text counts as empty: its end id is packed like any tail.
    Repeated rows and doc_ids are packed row by row; an empty table gives no
    sequences. Only the last sequence can need padding.
    """
    tokens, dtype = tokenize(docs, end_id, tokenizer)
    tokens = materialize(tokens, "pack-tokens")
    pieces = place_documents(tokens.select("part", "row", "n_tokens"), capacity)
    placed = tokens.join(pieces, ["part", "row"]).select("doc_id", "n_tokens", "ids", *(
        F.col(f"pieces.{c}").alias(c) for c in ("start", "length", "sequence_id", "offset")
    ))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                ends, ids = binary_values(rows.column("ids"), dtype)
                lists = {c: rows.column(c) for c in ("start", "length", "sequence_id", "offset")}
                flat = {c: x.flatten() for c, x in lists.items()}
                owner = np.repeat(np.arange(len(rows)), lists["start"].value_lengths().to_numpy())
                begin = ends[owner] + flat["start"].to_numpy()
                size = flat["length"].to_numpy()
                parts = [ids[a : a + n].astype("<u4") for a, n in zip(begin, size)]
                out = {"doc_id": rows.column("doc_id").take(pa.array(owner)), "start": flat["start"], "length": flat["length"]}
                if with_ids:
                    data = np.concatenate(parts) if parts else np.zeros(0, "<u4")
                    out["ids"] = binary_array(np.concatenate([[0], np.cumsum(size)]), data)
                out["ids_crc32"] = pa.array([zlib.crc32(p) for p in parts], pa.int64())
                out["doc_tokens"] = rows.column("n_tokens").take(pa.array(owner))
                yield pa.record_batch(out | {"sequence_id": flat["sequence_id"], "offset": flat["offset"]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids = "ids binary, " if with_ids else ""
    return placed.mapInArrow(cut, (
        f"doc_id {id_type}, start long, length long, {ids}ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    ))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), with_ids=False)
