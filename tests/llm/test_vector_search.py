"""Exact vector search against all inner products, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.vector_search import ImpactIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def by_all_products(rows, k, every):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, q in dict((i, v) for i, v in usable if i % every == 0).items():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)[:k]
        found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored)]
    return sorted(found)


def made_up_vectors(rng, n, dims):
    vectors = np.float32(rng.normal(0, 0.2, (n, dims)))
    vectors[n // 2 : n // 2 + n // 10] = vectors[0]
    return [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block_cells", [1 << 24, 2000])
def test_search_equals_all_products(spark, block_cells):
    rows = made_up_vectors(np.random.default_rng(2), 900, 12)
    rows += [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1010, [float("inf")] + [0.0] * 11), (1020, [0.0] * 12), (1030, [5.0]), (1040, []), (-10, [-300.0] * 12), (None, [9.0] * 12)]
    rows += [rows[5]]
    table = spark.createDataFrame([(i, v, 1, 2, "clash") for i, v in rows], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=7, block_cells=block_cells)
    assert sorted(tuple(r) for r in found.collect()) == by_all_products(rows, 7, 10)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1, 2, "clash") for i in range(3)], SCHEMA)
    assert sorted(tuple(r) for r in nearest_vectors(table, F.col("vec_id") == 0, k=9).collect()) == [(0, 1, 1, 1 << 20), (0, 2, 2, 1 << 20)]
    assert nearest_vectors(table.where("false"), F.col("vec_id") == 0, k=9).count() == 0


def test_impacts_bound_scores_and_spare_most_vectors():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 128, (4000, 64))).astype(np.int64)
    index = ImpactIndex(np.arange(4000), vectors)
    for query in vectors[:20]:
        segments, impacts, left, base = index.plan(query)
        assert (np.diff(impacts) <= 0).all() and abs(left[-1]) < 1e-3
        reached = np.full(4000, base)
        for s, impact in zip(segments, impacts):
            reached[index.postings[index.ends[s] : index.ends[s + 1]]] += impact
        scores = vectors @ query
        assert (reached >= scores).all()
        assert (reached >= np.sort(scores)[-10]).mean() < 0.05
