"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.bpe import WordEncoder, read_definition
from reelstats.llm.words import WordMemo, split_words, text_slices

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text, ...).

    Pre-tokens are merged in batches by ``RankMerger``; a word is merged once
    and remembered. Counts equal those of the tokenizers library without
    special tokens added. A null text counts as empty and has no tokens;
    repeated rows are counted one by one; other columns are ignored.
    """
    definition = read_definition(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(definition)

        def sizes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            counts, _ = encode(words)
            return np.ones(len(words), np.int64), counts

        memo = WordMemo(sizes)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                offsets, codes, words = split_words(texts)
                each = memo.scalars(words)[codes]
                total = np.concatenate([[0], np.cumsum(each)])
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array(total[offsets[1:]] - total[offsets[:-1]], pa.int64()),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training context."""
    counts = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
