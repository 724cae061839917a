"""Bucketed running totals, row numbers, forward fill, sketched AUC and folds
against brute-force versions computed in pandas on small built tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from courtside.operators import evaluation as EV
from courtside.operators.ordering import forward_fill, global_row_number, running_sums
from courtside.operators.prep import stratified_folds


def _frame(n: int = 2000, seed: int = 3) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], n, p=[0.7, 0.2, 0.1]),  # one hot group
        "k": np.arange(n)[rng.permutation(n)],
        "v": rng.integers(0, 5, n).astype(float),
        "x": np.where(rng.random(n) < 0.4, np.nan, rng.normal(size=n)),
    })


def test_running_sums_match_pandas(spark):
    pdf = _frame()
    df = spark.createDataFrame(pdf)
    got = running_sums(df, ["g"], ["k"], ["v"], buckets=7).toPandas().sort_values(["g", "k"])
    want = pdf.sort_values(["g", "k"]).assign(v_cum=lambda d: d.groupby("g")["v"].cumsum())
    assert np.allclose(got["v_cum"].to_numpy(), want["v_cum"].to_numpy())


def test_global_row_number_is_dense_and_ordered(spark):
    pdf = _frame()
    got = global_row_number(spark.createDataFrame(pdf), ["k"], buckets=5).toPandas().sort_values("k")
    assert got["row_number"].tolist() == list(range(1, len(pdf) + 1))


def test_forward_fill_matches_pandas(spark):
    pdf = _frame()
    pdf.loc[pdf["k"] < 5, "x"] = np.nan  # leading nulls fall back to 0
    df = spark.createDataFrame(pdf.astype({"x": "float64"})).replace(float("nan"), None)
    got = forward_fill(df, ["k"], ["x"], buckets=6).toPandas().sort_values("k")
    want = pdf.sort_values("k")["x"].ffill().fillna(0.0)
    assert np.allclose(got["x"].to_numpy(), want.to_numpy())


def _auc_brute(y: np.ndarray, p: np.ndarray) -> float:
    pos, neg = p[y == 1], p[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_exact_and_sketched_auc(spark):
    rng = np.random.default_rng(11)
    n = 3000
    y = rng.integers(0, 2, n)
    p = np.round(np.clip(0.5 + 0.2 * (y - 0.5) + rng.normal(0, 0.2, n), 0, 1), 2)  # many ties
    pdf = pd.DataFrame({"m": "x", "y_true": y, "y_pred": (p >= 0.5).astype(int), "y_prob": p})
    df = spark.createDataFrame(pdf)
    exact = EV.roc_auc(df, ["m"]).collect()[0].roc_auc
    assert exact == pytest.approx(_auc_brute(y, p), abs=1e-12)
    approx = EV.approx_roc_auc(df, ["m"]).collect()[0]
    assert abs(approx.roc_auc - exact) <= 0.005
    one_class = spark.createDataFrame(pdf[pdf.y_true == 1])
    assert EV.roc_auc(one_class, ["m"]).collect()[0].roc_auc is None
    assert EV.approx_roc_auc(one_class, ["m"]).collect()[0].roc_auc is None


def test_stratified_folds_balanced_and_stable(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"game_id": [f"g{i:05d}" for i in range(997)], "label": rng.random(997) < 0.3})
    df = spark.createDataFrame(pdf)
    a = stratified_folds(df, "label", "game_id", k=5, seed=42).toPandas()
    sizes = a.groupby(["label", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    b = stratified_folds(df.repartition(3).orderBy("label"), "label", "game_id", k=5, seed=42).toPandas()
    merged = a.merge(b, on="game_id")
    assert (merged["fold_x"] == merged["fold_y"]).all()


def test_plain_and_bucketed_paths_agree(spark):
    pdf = _frame(500)
    df = spark.createDataFrame(pdf)
    a = running_sums(df, ["g"], ["k"], ["v"]).toPandas().sort_values("k")
    b = running_sums(df, ["g"], ["k"], ["v"], buckets=4).toPandas().sort_values("k")
    assert np.allclose(a["v_cum"].to_numpy(), b["v_cum"].to_numpy())
