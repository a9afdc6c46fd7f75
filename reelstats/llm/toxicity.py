"""Toxicity scores from subword-bag embeddings averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.words import WordMemo, ragged_take, split_words, text_slices

TRAINING_DOCUMENTS = 4000
BUCKETS, DIMENSIONS = 1 << 17, 8
SUBWORDS = (3, 4, 5)  # characters
STEPS, RATES = 60, (0.3, 0.015, 0.015)  # of the embeddings, the softmax and its bias
SHARPNESS = 50.0  # a few words in a hundred decide, so that averages are small
LEAN, LEAST_DOCUMENTS = 4, 4  # standard errors, and documents, for a subword to take part
EDGES = ".,;:!?\"'()[]{}*#$%&|"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(how many, buckets) of each word's character runs, its ends marked; misspellings share most of them."""
    marked = [f"<{w.lower().strip(EDGES)}>" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(letters))
    found, owners, run = [], [], letters * np.uint64(0x9E3779B1)
    for n in range(2, max(SUBWORDS) + 1):
        run = run[:-1] * np.uint64(0x01000193) + letters[n - 1 :] if len(run) > 1 else run[:0]
        if n in SUBWORDS:
            inside = np.flatnonzero(left[: len(run)] >= n)
            found.append(((run[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64))
            owners.append(owner[inside])
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owners, kind="stable")
    return np.bincount(owners, minlength=len(words)), found[order]


class _Mean:
    """Weighted sums of rows by group, forwards and backwards."""

    def __init__(self, group: np.ndarray, item: np.ndarray, weight: np.ndarray, groups: int, items: int):
        self.sides = []
        for to, size, of in ((group, groups, item), (item, items, group)):
            order = np.argsort(to, kind="stable")
            first = np.flatnonzero(np.diff(to[order], prepend=-1))
            self.sides.append((of[order], weight[order, None], first, to[order][first], size))

    def __call__(self, rows: np.ndarray, back: bool = False) -> np.ndarray:
        of, weight, first, to, size = self.sides[back]
        out = np.zeros((size, rows.shape[1]), np.float32)
        if len(first):
            out[to] = np.add.reduceat(rows[of] * weight, first)
        return out


def telling_subwords(
    doc: np.ndarray, word: np.ndarray, starts: np.ndarray, buckets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Buckets whose documents lean to one label by more than chance allows.

    ``doc`` and ``word`` pair the documents, in order, with their distinct
    words; a few documents are spread out to subwords at a time.
    """
    documents, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for first in range(0, len(labels), 100):
        some = slice(*np.searchsorted(doc, [first, first + 100]))
        runs, each = ragged_take(starts, buckets, word[some])
        found = np.unique(np.repeat(doc[some], np.diff(runs)) * BUCKETS + each)
        documents += np.bincount(found % BUCKETS, minlength=BUCKETS)
        positive += np.bincount(found % BUCKETS, labels[found // BUCKETS], BUCKETS)
    share = labels.mean()
    lean = (positive - documents * share) / np.sqrt(documents * share * (1 - share) + 1)
    return np.flatnonzero((np.abs(lean) > LEAN) & (documents >= LEAST_DOCUMENTS))


def train(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """(score of each subword bucket, bias): embeddings and softmax are fitted jointly, then multiplied out."""
    positive = float(labels.sum())
    bias = np.array([0.0, np.log((positive + 0.5) / (len(labels) - positive + 1))], np.float32)
    if not 0 < positive < len(labels):
        return np.zeros(BUCKETS, np.float32), float(bias[1])
    offsets, codes, words = split_words(pa.array(texts, pa.large_string()))
    length = np.diff(offsets)
    pair, count = np.unique(np.repeat(np.arange(len(texts)), length) * len(words) + codes, return_counts=True)
    doc, word = pair // len(words), pair % len(words)
    sizes, buckets = subwords(words)
    known = telling_subwords(doc, word, np.concatenate([[0], np.cumsum(sizes)]), buckets, labels)
    column = np.full(BUCKETS, -1)
    column[known] = np.arange(len(known))
    owner, told = np.repeat(np.arange(len(words)), sizes), column[buckets] >= 0
    to_words = _Mean(owner[told], column[buckets[told]], (1 / np.maximum(sizes, 1))[owner[told]].astype(np.float32), len(words), len(known))
    used = np.bincount(owner[told], minlength=len(words))[word] > 0
    to_docs = _Mean(doc[used], word[used], (count / length[doc])[used].astype(np.float32), len(texts), len(words))
    rng = np.random.default_rng(7)
    parameters = [
        rng.normal(0, 0.01, (len(known), DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
        bias,
    ]
    motion = [np.zeros_like(p) for p in parameters]
    target = np.eye(2, dtype=np.float32)[labels]
    for _ in range(STEPS):
        vectors, weights, bias = parameters
        docs = to_docs(to_words(vectors)) * SHARPNESS
        logits = docs @ weights + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(texts)
        slopes = [to_words(to_docs(error @ weights.T * SHARPNESS, back=True), back=True), docs.T @ error, error.sum(axis=0)]
        for p, slope, moved, rate in zip(parameters, slopes, motion, RATES):
            moved *= 0.9
            moved += slope / (np.linalg.norm(slope) + 1e-8)
            p -= rate * moved
    vectors, weights, bias = parameters
    scores = np.zeros(BUCKETS, np.float32)
    scores[known] = vectors @ (weights[:, 1] - weights[:, 0]) * SHARPNESS
    return scores, float(bias[1] - bias[0])


def score_toxicity(docs: DataFrame, scores: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text, ...): the chance that it is toxic.

    A null, empty or blank text has no subwords and gets the chance that the
    bias alone gives; repeated rows are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weigh(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            sizes, buckets = subwords(words)
            total = np.bincount(np.repeat(np.arange(len(words)), sizes), scores[buckets], len(words))
            return np.ones(len(words), np.int64), total / np.maximum(sizes, 1)

        memo = WordMemo(weigh)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                offsets, codes, words = split_words(texts)
                total = np.concatenate([[0], np.cumsum(memo.scalars(words)[codes])])
                mean = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
                chance = 1 / (1 + np.exp(-np.clip(mean + bias, -50, 50)))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(chance, pa.float64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def is_held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Toxicity of every document, learned from at most ``training_documents`` labelled ones; a fifth is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(F.col("toxic").isin(0, 1) & ~is_held_out("doc_id"))
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    scores, bias = train(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy(int))
    found = score_toxicity(docs, scores, bias)
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
