"""Contributions of features to boosted scores, against every order in which features can become known."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.models import classifiers as C
from courtside.models import explain as X
from courtside.plans.modelling import explain_boosted

FEATURES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def games(spark):
    """Made-up rows whose label follows three features; the fourth never varies. Some values are missing, some rows repeat."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(160, 3)).round(2)
    y = x[:, 0] * x[:, 1] + x[:, 2] + 0.3 * rng.normal(size=160) > 0
    rows = [(f"g{k}", *(None if (k + j) % 31 == 0 else float(v) for j, v in enumerate(r)), 1.0, bool(t)) for k, (r, t) in enumerate(zip(x, y, strict=True))]
    rows += [("again", *rows[5][1:])]
    return spark.createDataFrame(rows, "game_id string, a double, b double, c double, unused double, label boolean").cache()


def known_score(nodes, row, known, node=0):
    """A tree's value where only the features in ``known`` are."""
    prediction, rows, left, right, feature, threshold = nodes[node]
    if left < 0:
        return prediction
    if feature in known:
        return known_score(nodes, row, known, left if row[feature] <= threshold else right)
    return sum(nodes[child][1] / rows * known_score(nodes, row, known, child) for child in (left, right))


def test_contributions_match_all_orders_of_features(games):
    model = C.fit_model("boosted_trees", games, FEATURES, "label", {"maxIter": 6, "maxDepth": 4})
    trees, own = [], X.paths

    def seen(nodes, scale):
        trees.append((nodes, scale))
        return own(nodes, scale)

    X.paths = seen
    try:
        got = explain_boosted(model, games, ["game_id"], FEATURES).collect()
    finally:
        X.paths = own
    rows = {r["game_id"]: [r[f] for f in FEATURES] for r in model.stages[0].transform(games).collect()}
    odds = {r["game_id"]: r["probability"] for r in C.score(model, games, ["game_id"]).collect()}
    found: dict[str, dict] = {}
    for r in got:
        found.setdefault(r["game_id"], {})[r["feature"]] = r

    def score(row, known):
        return sum(scale * known_score(nodes, row, known) for nodes, scale in trees)

    orders = list(itertools.permutations(range(4)))
    assert len(found) == 161 and all(len(f) == 4 for f in found.values())
    for game in ["g0", "g1", "g31", "g77", "g159"]:
        row, parts = rows[game], found[game]
        for k, feature in enumerate(FEATURES):
            want = np.mean([score(row, {*o[: o.index(k)], k}) - score(row, {*o[: o.index(k)]}) for o in orders])
            assert parts[feature]["contribution"] == pytest.approx(want, abs=1e-9)
        assert parts["a"]["base_value"] == pytest.approx(score(row, set()), abs=1e-9)
    for game, parts in found.items():
        first = parts["a"]
        assert first["base_value"] + sum(p["contribution"] for p in parts.values()) == pytest.approx(first["score"], abs=1e-9)
        assert 1 / (1 + math.exp(-first["score"])) == pytest.approx(odds[game], abs=1e-9)
        ranked = sorted(parts.values(), key=lambda p: (-abs(p["contribution"]), p["feature"]))
        assert [p["importance_rank"] for p in ranked] == [1, 2, 3, 4] and parts["unused"]["contribution"] == 0
    assert [found["again"][f]["contribution"] for f in FEATURES] == [found["g5"][f]["contribution"] for f in FEATURES]


def test_trees_without_splits(games):
    model = C.fit_model("boosted_trees", games, FEATURES, "label", {"maxIter": 2, "maxDepth": 0})
    got = explain_boosted(model, games, ["game_id"], FEATURES).collect()
    assert len(got) == 4 * 161 and {r["contribution"] for r in got} == {0.0} and all(r["score"] == r["base_value"] for r in got)


def test_rows_of_one_partition_are_explained_by_many_tasks(spark):
    """Made-up rows in one partition; the only split sends one training row in four to the left."""
    leaves = X.Leaves(np.array([[0], [0]]), np.array([[-np.inf], [0.5]]), np.array([[0.5], [np.inf]]), np.array([[0.25], [0.75]]), np.array([4.0, 8.0]))
    rows = spark.range(0, 3 * X.ROWS_PER_TASK, 1, 1).select("id", (F.col("id") % 2).cast("double").alias("a"))
    got = X.contributions(rows, ["id"], ["a"], leaves).select("id", "score", "contributions", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in got}) > 2
    assert {r["id"]: (r["score"], r["contributions"]) for r in got} == {k: (8.0, [1.0]) if k % 2 else (4.0, [-3.0]) for k in range(3 * X.ROWS_PER_TASK)}
    assert len(got) == 3 * X.ROWS_PER_TASK
