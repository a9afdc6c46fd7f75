"""Models against direct solutions on small made-up ratings and the sample tables."""

from __future__ import annotations

import math

import numpy as np
from reelstats.operators.pairs import pair_sums


def _ratings(spark, data):
    return spark.createDataFrame(
        [(u, m, r, 1_600_000_000) for u, m, r in data], "userId int, movieId int, rating double, timestamp bigint"
    )


def test_pair_sums_match_brute_force_with_split_rows(spark):
    rng = np.random.default_rng(2)
    entries = {(int(u), int(m)): float(rng.integers(1, 11)) / 2 for u in range(6) for m in range(40) if rng.random() < 0.5}
    entries.update({(99, m): 4.0 for m in range(40)})  # one row holding every column
    df = spark.createDataFrame([(u, m, v) for (u, m), v in entries.items()], "userId int, movieId int, rating double")
    got = {(r["a"], r["b"]): (r["n"], r["dot"], r["sq_a"], r["sq_b"]) for r in pair_sums(df, "userId", "movieId", "rating", block=4).collect()}
    expected = {}
    for (u, a), va in entries.items():
        for (w, b), vb in entries.items():
            if u == w and a < b:
                n, dot, sa, sb = expected.get((a, b), (0, 0.0, 0.0, 0.0))
                expected[(a, b)] = (n + 1, dot + va * vb, sa + va * va, sb + vb * vb)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key][0] == value[0]
        assert all(math.isclose(x, y) for x, y in zip(got[key][1:], value[1:]))
