"""Whitening against a dense eigenvalue decomposition, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstats.llm.eigenpairs import leading_eigenpairs
from reelstats.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


@pytest.mark.parametrize("dims, spread", [(1, 1), (5, 1), (150, 1), (150, 0.97), (64, 0)])
def test_leading_pairs_equal_a_dense_decomposition(dims, spread):
    rows = np.random.default_rng(dims).normal(size=(2000, dims)) * float(spread) ** np.arange(dims)
    matrix = rows.T @ rows
    values, vectors = leading_eigenpairs(lambda columns: matrix @ columns, dims, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-11, atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * max(values[0], 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitening_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(6)
    plain = [[float(x) for x in v] for v in np.float32(rng.normal(0.3, 0.2, (400, 20)) * np.linspace(1, 0.3, 20))]
    rows = list(enumerate(plain)) + [(7, plain[7]), (900, plain[3]), (None, plain[4]), (901, [0.5])]
    left_out = [(902, None), (903, [None] * 20), (904, [math.nan] * 20), (905, [math.inf] * 20)]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + left_out], SCHEMA)
    model = fit_whitening(table, components=6)
    whole = np.array([[math.floor(64 * c) + 1_000_000 for c in v + [0.0] * (20 - len(v))] for _, v in rows])
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and (model.sums == fit.sum(axis=0)).all()
    assert np.allclose(model.values, values[::-1][:6], rtol=1e-10) and math.isclose(model.trace, values.sum(), rel_tol=1e-10)
    assert model.identity_error < 1e-9
    found = whiten(table, model).collect()
    assert sorted(r.vec_id or -1 for r in found) == sorted(i or -1 for i, _ in rows)
    expected = (whole - fit.mean(axis=0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    turned = np.sign((vectors[:, ::-1][:, :6] * model.components).sum(axis=0))
    by_id = {i: (e * turned, int(sum(int(d) ** 2 for d in len(fit) * w - fit.sum(axis=0)))) for (i, _), e, w in zip(rows, expected, whole)}
    for row in found:
        assert np.allclose(row.whitened, by_id[row.vec_id][0], atol=1e-8) and row.deviation == by_id[row.vec_id][1]


def test_without_vectors_or_variance(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, "", 1)], SCHEMA)) is None
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 1) for i in range(3)], SCHEMA)
    model = fit_whitening(same)
    assert (model.n, len(model.values)) == (1, 0) and [r.whitened for r in whiten(same, model).collect()] == [[]] * 3
