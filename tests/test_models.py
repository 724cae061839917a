"""Classifiers on a built table with a planted signal: the logistic fit against a
Newton solve of its objective, Bayes parameters against direct moments,
learning, repeatability, and a save / load round trip."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from courtside.models import classifiers as C

FEATURES = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 3))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.3
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    pdf = pd.DataFrame(x, columns=FEATURES).assign(game_id=[f"g{i:04d}" for i in range(n)], label=y)
    pdf.loc[::37, "f3"] = np.nan  # missing values for the train-mean fill
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    return df


def _newton(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Minimise sum(w * log loss) + 0.5 * |beta|^2 (intercept unpenalised)."""
    xi = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xi.shape[1])
    pen = np.eye(xi.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xi @ beta))
        grad = xi.T @ (w * (p - y)) + pen @ beta
        hess = (xi * (w * p * (1 - p))[:, None]).T @ xi + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_solve(spark, planted):
    model = C.fit_model("logistic_regression", planted, FEATURES, "label")
    prepared = model.stages[1].transform(model.stages[0].transform(planted)).toPandas()
    y = prepared["label"].astype(float).to_numpy()
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    beta = _newton(prepared[FEATURES].to_numpy(), y, w)
    lr = C.final_stage(model)
    assert np.allclose(lr.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert lr.intercept == pytest.approx(beta[-1], abs=1e-4)


def test_naive_bayes_parameters_are_class_moments(spark, planted):
    model = C.fit_model("naive_bayes", planted, FEATURES, "label")
    prepared = model.stages[1].transform(model.stages[0].transform(planted)).toPandas()
    nb = C.final_stage(model)
    eps = 1e-9 * prepared[FEATURES].var(ddof=0).max()
    for k, label in enumerate([False, True]):
        rows = prepared[prepared["label"] == label][FEATURES]
        assert np.allclose(nb.theta.toArray()[k], rows.mean().to_numpy(), atol=1e-9)
        assert np.allclose(nb.sigma.toArray()[k], rows.var(ddof=0).to_numpy() + eps, atol=1e-9)
        assert np.exp(nb.pi.toArray()[k]) == pytest.approx(len(rows) / len(prepared))


@pytest.mark.parametrize("name", C.MODELS)
def test_models_learn_and_round_trip(spark, planted, name):
    from courtside.operators.evaluation import roc_auc

    model = C.fit_model(name, planted, FEATURES, "label")
    scored = C.score(model, planted, ["game_id", "label"])
    probs = scored.select("probability").toPandas()["probability"]
    assert probs.between(0, 1).all()
    auc = roc_auc(
        scored.selectExpr("'m' AS m", "CAST(label AS INT) AS y_true", "prediction AS y_pred", "probability AS y_prob"), ["m"]
    ).collect()[0].roc_auc
    assert auc > 0.75
    again = C.score(C.fit_model(name, planted, FEATURES, "label"), planted, ["game_id"]).toPandas().sort_values("game_id")
    first = scored.toPandas().sort_values("game_id")
    assert np.allclose(again["probability"].to_numpy(), first["probability"].to_numpy())
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp")
    target = C.save(model, path, name, FEATURES, {"validation_roc_auc": auc})
    loaded, meta = C.load(path)
    assert meta["model"] == name and meta["features"] == FEATURES
    assert target.endswith("ensemble" if name in C.ENSEMBLES else "baseline")
    after = C.score(loaded, planted, ["game_id"]).toPandas().sort_values("game_id")
    assert np.allclose(after["probability"].to_numpy(), first["probability"].to_numpy())


def test_fits_read_few_rows_in_one_task(planted):
    """Every pass of a fit costs a report to the driver for each task."""
    tasks = []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            tasks.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    C.fit_model("own", planted.repartition(40), FEATURES, "label", estimator=Watched())
    assert tasks == [1]
