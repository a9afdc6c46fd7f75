"""Tables of token ids: one binary value of little-endian ids for each document."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.bpe import LibraryMerger, WordEncoder, read_definition
from reelstats.llm.words import WordMemo, split_words, text_slices


def id_dtype(vocabulary: int) -> str:
    """Two bytes an id where the vocabulary allows it, else four."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """One binary value for each run of ``data`` between offsets."""
    ends = (offsets * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())


def binary_values(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, values) of a binary column of fixed-size numbers, without copying."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(dtype) if len(column) else np.zeros(0, dtype)
    return (ends - ends[0]) // np.dtype(dtype).itemsize, data


def tokenize(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> tuple[DataFrame, str]:
    """(doc_id, part, row, n_tokens, ids) of every document, and the dtype of ``ids``.

    Ids are the tokenizers library's without added special tokens, followed
    by ``end_id``. A null text counts as empty and has the end alone. ``part``
    and ``row`` name a row once the result is written, also where a doc_id
    repeats.
    """
    definition = read_definition(tokenizer)
    parsed = json.loads(definition)
    largest = max(*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"]), end_id)
    dtype = id_dtype(largest + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0
        memo = WordMemo(WordEncoder(definition, LibraryMerger(definition).merge))
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                offsets, codes, words = split_words(texts)
                ends, ids = memo.runs(words, codes)
                at = ends[offsets]
                sizes = np.diff(at) + 1
                out = np.full(at[-1] + len(rows), end_id, dtype)
                keep = np.ones(len(out), bool)
                keep[np.cumsum(sizes) - 1] = False
                out[keep] = ids
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "part": pa.array(np.full(len(rows), part, np.int32)),
                    "row": pa.array(np.arange(done, done + len(rows))),
                    "n_tokens": pa.array(sizes),
                    "ids": binary_array(np.concatenate([[0], np.cumsum(sizes)]), out),
                })
                done += len(rows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, row long, n_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema), dtype
