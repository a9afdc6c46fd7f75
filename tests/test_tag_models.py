"""Tag effects against a dense solution, and tag suggestions against the most used tags."""

from __future__ import annotations

import random

import numpy as np
import pytest
from reelstats.operators import ridge
from reelstats.operators.related import best_related
from reelstats.operators.ridge import label_effects
from reelstats.plans import tags
from reelstats.runtime import materialize
from table_checks import query_plan


def _dense(carried, items, penalty):
    labels = sorted({label for _, label in carried})
    x = np.array([[(i, label) in carried for label in labels] for i in items], float)
    y = np.array(list(items.values()))
    x -= x.mean(0)
    return dict(zip(labels, np.linalg.solve(x.T @ x + penalty * np.eye(len(labels)), x.T @ (y - y.mean()))))


def test_effects_are_shuffled_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(ridge, "materialize", lambda df, *purpose: plans.append(query_plan(df)) or materialize(df, *purpose))
    carried = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "b")], "item int, label string")
    label_effects(carried, spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0)], "item int, y double"), "item", "label", "y")
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_effects_minimise_the_penalised_error(spark):
    draw = random.Random(2)
    items = {i: draw.uniform(0.5, 5) for i in range(120)}
    # Everything carries "all", and "twin" goes wherever "t0" does.
    carried = {(i, f"t{draw.randrange(8)}") for i in range(100) for _ in range(4)} | {(i, "all") for i in items}
    carried |= {(i, "twin") for i, label in carried if label == "t0"}
    outside = {(999, "t1"), (999, "elsewhere")}
    got = label_effects(spark.createDataFrame(sorted(carried | outside), "item int, label string"),
                        spark.createDataFrame(list(items.items()), "item int, y double"), "item", "label", "y", penalty=10.0)
    found = {r["label"]: r["effect"] for r in got.collect()}
    expected = _dense(carried, items, 10.0)
    assert found.keys() == expected.keys()
    assert all(abs(found[label] - expected[label]) < 2e-6 for label in expected)
    assert found["twin"] == pytest.approx(found["t0"], abs=1e-9)


def test_effects_of_nothing(spark):
    ratings = spark.createDataFrame([(1, 4.0)], "movieId int, rating double")
    assert tags.rating_effects(ratings, spark.createDataFrame([(1, "a")], "movieId int, tag string")).count() == 0


def test_related_labels_equal_a_full_table_of_fits(spark):
    draw = random.Random(5)
    carried = {(item, draw.randrange(30)) for item in range(40) for _ in range(item % 7 + 1)}
    links = {(own, label): draw.choice([0.25, 0.5, 1.0]) for own in range(25) for label in draw.sample(range(30), 6)}
    fits = {}
    for item, own in carried:
        for (first, label), weight in links.items():
            if first == own and (item, label) not in carried:
                fits.setdefault(item, {}).setdefault(label, []).append(weight)
    expected = {i: sorted((-sum(w), label) for label, w in f.items())[:4] for i, f in fits.items()}
    rows = spark.createDataFrame(sorted(carried), "item int, label int")
    weights = spark.createDataFrame([(*pair, w) for pair, w in links.items()], "own int, label int, weight double")
    for block_links, task_terms in ((10**6, 10**6), (40, 100)):
        found = {}
        for r in best_related(rows, weights, 4, 6, block_links, task_terms).collect():
            found.setdefault(r["item"], []).append((-r["score"], r["label"]))
        assert {i: sorted(f)[:4] for i, f in found.items()} == expected


def test_suggestions_are_new_and_complete(spark):
    rows = [(1, "War"), (1, "sad"), (2, "war "), (2, "sad"), (2, "slow"), (3, "slow"), (3, ""), (4, "funny"), (4, "funny")]
    got = tags.tag_suggestions(spark.createDataFrame(rows, "movieId int, tag string"), k=2).collect()
    found = {m: [r["tag"] for r in sorted(got, key=lambda r: r["rank"]) if r["movieId"] == m] for m in (1, 2, 3, 4)}
    assert found == {1: ["slow", "funny"], 2: ["funny"], 3: ["sad", "war"], 4: ["sad", "slow"]}
