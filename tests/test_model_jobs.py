"""The model jobs on the small tables: what they report must follow from the fitted models and the rows of each split."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from courtside.models import classifiers as C
from courtside.operators.labels import LABEL
from courtside.operators.prep import stratified_folds
from courtside.plans import backtest, modelling
from courtside.plans.quality import split_training_table
from courtside.sources.tables import read_table


@pytest.fixture(scope="module")
def run(spark, root):
    return modelling.training_run(spark, root)


@pytest.fixture(scope="module")
def table(spark, root):
    return split_training_table(spark, root)


def figures(y, p):
    """Accuracy, precision, recall, F1 and AUC, pair by pair."""
    y, p = np.asarray(y, bool), np.asarray(p, float)
    hit = p >= 0.5
    tp = (hit & y).sum()
    pairs = (p[y][:, None] > p[~y]).sum() + 0.5 * (p[y][:, None] == p[~y]).sum()
    return [(hit == y).mean(), tp / max(hit.sum(), 1), tp / max(y.sum(), 1), 2 * tp / max(hit.sum() + y.sum(), 1),
            pairs / (y.sum() * (~y).sum()) if 0 < y.sum() < len(y) else None]


def split_figures(run, table, name, split):
    scored = C.score(run.models[name], table.where(F.col("split") == split), [LABEL]).toPandas()
    return figures(scored[LABEL], scored["probability"])


def close(got, want):
    assert [g is None for g in got] == [w is None for w in want]
    assert np.allclose([g or 0 for g in got], [w or 0 for w in want])


def test_saved_models_score_as_before(spark, root, table):
    rows = modelling.model_save_load(spark, root).collect()
    assert len(rows) == 4 * table.where("split = 'test'").count() and {r["model"] for r in rows} == set(C.MODELS)
    assert all(r["prob_before"] == pytest.approx(r["prob_after"], abs=1e-12) for r in rows)


def test_coefficients_and_importances_are_those_of_the_models(spark, root, run):
    coefficients = dict(zip(modelling.FEATURES, C.final_stage(run.models["logistic_regression"]).coefficients, strict=True))
    got = sorted(modelling.logistic_coefficients(spark, root).collect(), key=lambda r: r["rank"])
    assert {r["feature"]: r["coefficient"] for r in got} == {f: pytest.approx(c, abs=1e-6) for f, c in coefficients.items()}
    assert [r["rank"] for r in got] == list(range(1, 16)) and all(abs(a["coefficient"]) >= abs(b["coefficient"]) for a, b in zip(got, got[1:], strict=False))
    importances = dict(zip(modelling.FEATURES, C.final_stage(run.models["random_forest"]).featureImportances.toArray(), strict=True))
    top = modelling.tree_importances(spark, root, top_n=5).collect()
    assert {r["feature"]: r["importance"] for r in top} == {f: pytest.approx(importances[f]) for f in sorted(importances, key=lambda f: (-importances[f], f))[:5]}
    kept = {r["feature"] for r in modelling.importance_selection(spark, root, 0.06).where("kept").collect()}
    assert kept == {f for f, v in importances.items() if v > 0.06} and 0 < len(kept) < 15


def test_cross_validation_of_naive_bayes_matches_a_plain_one(spark, root, table):
    train = table.where("split = 'train'")
    rows = stratified_folds(C.cleaning(modelling.FEATURES).fit(train).transform(train), LABEL, "game_id").toPandas()
    x, y, fold = rows[modelling.FEATURES].to_numpy(float), rows[LABEL].to_numpy(bool), rows["fold"].to_numpy()
    found = []
    for k in range(5):
        seen = fold != k
        spread = x[seen].std(0)
        z = (x - x[seen].mean(0)) / np.where(spread > 0, spread, 1)
        floor = 1e-9 * z[seen].var(0).max()
        odds = np.zeros(len(z))
        for sign, of in ((1, y), (-1, ~y)):
            own = z[seen & of]
            width = own.var(0) + floor
            odds += sign * (np.log((seen & of).sum()) - 0.5 * (np.log(width) + (z - own.mean(0)) ** 2 / width).sum(1))
        found.append(figures(y[~seen], 1 / (1 + np.exp(-np.clip(odds[~seen], -700, 700)))))
    got = {(r["model"], r["metric"]): r for r in modelling.cross_validate(spark, root).collect()}
    assert set(got) == {(m, k) for m in ("logistic_regression", "naive_bayes") for k in modelling.METRICS}
    for k, metric in enumerate(modelling.METRICS[:4]):
        r = got["naive_bayes", metric]
        assert (r["mean"], r["std"]) == (pytest.approx(np.mean([f[k] for f in found])), pytest.approx(np.std([f[k] for f in found])))


def test_tomorrows_fixtures_are_scored_and_exported(spark, root, tmp_path):
    day = modelling.default_prediction_date(spark, root) + dt.timedelta(days=1)
    got = modelling.predict_tomorrow(spark, root, export_dir=str(tmp_path / "out")).toPandas()
    feed = read_table(spark, root, "schedule").toPandas().sort_values("updated_at").groupby("GAME_ID").tail(1)
    due = feed[(feed["GAME_STATUS_ID"] == 1) & (feed["GAME_DATE_EST"].str[:10] == str(day))]
    assert len(due) and set(got["GAME_ID"]) == set(due["GAME_ID"])
    assert got["probability"].between(0, 1).all() and (got["prediction"] == (got["probability"] >= 0.5)).all()
    exported = [r for f in glob.glob(f"{tmp_path}/out/*.csv") for r in csv.DictReader(open(f))]
    assert {r["GAME_ID"]: float(r["probability"]) for r in exported} == dict(zip(got["GAME_ID"], got["probability"], strict=True))


def test_monthly_retraining_never_sees_its_own_month(spark, table):
    """Labels of one month are turned round; only later months may change. One feature has no value at first."""
    rows = table.where("game_date < '2021-02-01'").withColumn("win_pct_diff", F.when(F.col("game_date") > "2020-01-01", F.col("win_pct_diff")))
    month = dt.date(2020, 11, 1) if rows.where("trunc(game_date, 'month') = '2020-11-01'").count() else rows.selectExpr("percentile_approx(trunc(game_date, 'month'), 0.5)").first()[0]
    turned = rows.withColumn(LABEL, F.when(F.trunc("game_date", "month") == F.lit(month), ~F.col(LABEL)).otherwise(F.col(LABEL)))
    before, after = ({r["game_id"]: r for r in backtest.retrain_monthly(t).collect()} for t in (rows, turned))
    dates = sorted((r["game_date"] for r in before.values()))
    assert len(before) == rows.count()
    for game, r in before.items():
        first = r["game_date"].replace(day=1)
        assert r["month"] == first and r["train_games"] == sum(d < first for d in dates)
        if first <= month:
            assert r["probability"] == after[game]["probability"]
        if r["probability"] is not None:
            assert r["prediction"] == int(r["probability"] >= 0.5)
    later = [g for g, r in before.items() if r["month"] > month and r["probability"] is not None]
    assert later and any(before[g]["probability"] != after[g]["probability"] for g in later)
    assert any(r["probability"] is None for r in before.values())


def test_tuned_training_never_sees_later_labels(spark, root, tmp_path, monkeypatch, table):
    """With small grids and a model of the caller's own; flipping validation and test labels must leave every fit as it was."""
    monkeypatch.setattr(modelling, "FOREST_GRID", modelling.FOREST_GRID | {"numTrees": [3, 5], "maxDepth": [2]})
    monkeypatch.setattr(modelling, "BOOST_GRID", modelling.BOOST_GRID | {"maxIter": [2, 3], "maxDepth": [2]})
    own = {"stump": DecisionTreeClassifier(maxDepth=1, weightCol="weight", seed=1)}
    runs, train = [], modelling.run_training

    def kept(*args, **options):
        runs.append(train(*args, **options))
        return runs[-1]

    monkeypatch.setattr(modelling, "run_training", kept)
    monkeypatch.setattr(modelling, "cross_validate", lambda spark, *rest: spark.range(1))
    flipped = table.withColumn(LABEL, F.when(F.col("split") == "train", F.col(LABEL).cast("int")).otherwise(1 - F.col(LABEL).cast("int")))
    for name, rows in (("as_is", table), ("flipped", flipped)):
        monkeypatch.setattr(modelling, "split_training_table", lambda *_, rows=rows: rows)
        got = modelling.tuned_training_run(spark, root, draws=2, folds=2, classifiers=own, out_dir=str(tmp_path / name)).collect()
        best = {r["model"] for r in got if r["is_best"]}
        assert {(r["model"], r["split"]) for r in got} == {(m, "validation") for m in [*C.MODELS, "stump"]} | {(*best, "test")}
        assert {r["model"] for r in got if r["params"] != "default"} <= C.ENSEMBLES
        assert all(r["games"] == table.where(F.col("split") == r["split"]).count() for r in got)
        assert C.load(str(tmp_path / name))[1]["model"] in best
    for name in [*C.MODELS, "stump"]:
        a, b = (C.score(run.models[name], table, ["game_id"]).toPandas().set_index("game_id")["probability"].sort_index() for run in runs)
        assert np.allclose(a, b, atol=1e-9), name
    with pytest.raises(ValueError):
        modelling.fit_all(table, classifiers={"naive_bayes": own["stump"]})
