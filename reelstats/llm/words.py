"""Whole texts as codes of distinct words, so that work on a word is done once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows of ``batch`` holding about ``SLICE_BYTES`` of text, with nulls as empty texts.

    A row is never cut, so one longer text makes a slice of its own.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        used = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, used + SLICE_BYTES, side="right")))
        yield batch.slice(first, stop - first), texts.slice(first, stop - first)
        first = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """ASCII-white-space words of each text: (row offsets, word codes, distinct words).

    White space at either end of a text contributes an empty word.
    """
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    return offsets.astype(np.int64), coded.indices.to_numpy(), _strings(coded.dictionary)


def _strings(values: pa.Array) -> list[str]:
    """``to_pylist`` through one joined string, which is ten times as fast; no word holds a line feed."""
    if not len(values):
        return []
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values)
    return pc.binary_join(whole, pa.scalar("\n", values.type))[0].as_py().split("\n")


def ragged_take(offsets: np.ndarray, flat: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the chosen rows one after another, with their offsets."""
    lengths = offsets[rows + 1] - offsets[rows]
    out = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(out[-1]) + np.repeat(offsets[rows] - out[:-1], lengths)
    return out, flat[at]


class WordMemo:
    """Remembers what ``compute`` returned for each word, in bounded memory.

    ``compute`` takes a list of words and returns (lengths, values): a run of
    values for each word. When more than ``limit`` words or values are held,
    all are forgotten and computed again on demand.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.offsets, self.flat = np.zeros(1, np.int64), None

    def rows(self, words: list[str]) -> np.ndarray:
        """Row of each word in ``offsets`` and ``flat``, valid until the next call."""
        if len(self.index) > self.limit or self.offsets[-1] > 8 * self.limit:
            self._forget()
        get = self.index.get
        rows = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new = [words[i] for i in missing]
            lengths, values = self.compute(new)
            first = len(self.offsets) - 1
            self.index.update(zip(new, range(first, first + len(new))))
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
            self.flat = values if self.flat is None else np.concatenate([self.flat, values])
            rows[missing] = np.arange(first, first + len(new))
        return rows

    def scalars(self, words: list[str]) -> np.ndarray:
        """The value of each word, where ``compute`` gives every word one value."""
        rows = self.rows(words)
        return self.flat[rows] if words else np.zeros(0)

    def runs(self, words: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, values) of the runs of the words that ``codes`` name, one after another."""
        rows = self.rows(words)
        return ragged_take(self.offsets, self.flat, rows[codes]) if words else (np.zeros(1, np.int64), np.zeros(0))
