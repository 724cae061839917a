"""Training, selecting, saving and scoring the game classifiers.

The training table is split chronologically (70/15/15 by date, then id) and
materialised once; cleaning is fitted on the train split only and applied to
every split. Jobs that save artefacts write under the session's shared
checkpoint folder unless given an output folder.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.models import classifiers as C
from courtside.models import explain as X
from courtside.operators import evaluation as EV
from courtside.operators import form as FM
from courtside.operators import matchups as M
from courtside.operators.games import schedule_current
from courtside.operators.labels import LABEL
from courtside.operators.prep import stratified_folds
from courtside.operators.team_games import team_games
from courtside.plans.daily import run_daily_update
from courtside.plans.quality import feature_table_profile, split_training_table, training_version
from courtside.session import cut_lineage, scratch_path
from courtside.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = list(M.MATCHUP_FEATURES)
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def _split(spark: SparkSession, root: str) -> DataFrame:
    return split_training_table(spark, root).cache()


def _train(table: DataFrame) -> DataFrame:
    return table.where(F.col("split") == "train")


def _scored(model, rows: DataFrame, name: str) -> DataFrame:
    out = C.score(model, rows, ["game_id", "split", LABEL])
    return out.select(
        F.lit(name).alias("model"), "game_id", "split", "probability", "prediction",
        F.col(LABEL).cast("int").alias("y_true"),
    )


def _model_scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = _split(spark, root)
    model = C.fit_model(name, _train(table), FEATURES, LABEL)
    return C.score(model, table, ["game_id", "split"])


def logistic_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_scores(spark, root, "logistic_regression")


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_scores(spark, root, "random_forest")


def boosted_trees_model(spark: SparkSession, root: str) -> DataFrame:
    return _model_scores(spark, root, "boosted_trees")


def naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Fitted class means, variances and priors of the Gaussian naive Bayes model."""
    table = _split(spark, root)
    nb = C.final_stage(C.fit_model("naive_bayes", _train(table), FEATURES, LABEL))
    theta, sigma, pi = nb.theta.toArray(), nb.sigma.toArray(), nb.pi.toArray()
    rows = []
    for k, label_value in enumerate(nb.labels.toArray() if hasattr(nb, "labels") else [0.0, 1.0]):
        for j, f in enumerate(FEATURES):
            rows.append((bool(label_value == 1.0), f, float(theta[k][j]), float(sigma[k][j]), math.exp(float(pi[k]))))
    schema = f"{LABEL} boolean, feature string, mean double, variance double, prior double"
    return spark.createDataFrame(rows, schema)


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the standardized logistic model, ranked by magnitude."""
    table = _split(spark, root)
    lr = C.final_stage(C.fit_model("logistic_regression", _train(table), FEATURES, LABEL))
    coef = spark.createDataFrame(list(zip(FEATURES, [float(x) for x in lr.coefficients])), "feature string, coefficient double")
    # One row per feature: a bounded ranking window.
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc(F.abs("coefficient")), F.asc("feature"))
    return coef.select("feature", "coefficient", F.row_number().over(w).cast("int").alias("rank"))


def _importances(spark: SparkSession, root: str, model: str) -> DataFrame:
    table = _split(spark, root)
    fitted = C.final_stage(C.fit_model(model, _train(table), FEATURES, LABEL))
    values = [float(x) for x in fitted.featureImportances.toArray()]
    return spark.createDataFrame(list(zip(FEATURES, values)), "feature string, importance double")


def tree_importances(spark: SparkSession, root: str, model: str = "random_forest", top_n: int = 20) -> DataFrame:
    """The ``top_n`` features by importance (ties by name): a top-k report."""
    imp = _importances(spark, root, model)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("importance"), F.asc("feature"))
    ranked = imp.select(F.lit(model).alias("model"), "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top_n)


def importance_selection(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Keep features whose forest importance is above ``threshold``."""
    imp = _importances(spark, root, "random_forest")
    return imp.select("feature", "importance", (F.col("importance") > threshold).alias("kept"))


def fit_all(train: DataFrame, settings: dict[str, dict] | None = None, classifiers: dict[str, Estimator] | None = None) -> dict:
    """Fit the four models, with any ``settings`` of their own, and then the caller's ``classifiers``.

    Each fit is a chain of small Spark jobs, so submitting them from parallel
    threads keeps the cluster busy.
    """
    settings, classifiers = settings or {}, classifiers or {}
    if taken := set(classifiers) & set(C.MODELS):
        raise ValueError(f"names already in use: {sorted(taken)}")
    names = [*C.MODELS, *classifiers]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(C.fit_model, name, train, FEATURES, LABEL, settings.get(name), estimator=classifiers.get(name))
                   for name in names}
        return {name: futures[name].result() for name in names}


def explain_boosted(model, rows: DataFrame, keep: list[str], features: list[str] = FEATURES) -> DataFrame:
    """What each feature contributed to the log-odds that a boosted-trees pipeline gives each row."""
    leaves = X.boosted_leaves(C.final_stage(model))
    prepared = PipelineModel(model.stages[:-1]).transform(rows)
    return X.by_feature(X.contributions(prepared, keep, features, leaves), keep, features, leaves.base)


@dataclass
class TrainingRun:
    run_time: dt.datetime
    best: str
    models: dict = field(default_factory=dict)
    metrics: list = field(default_factory=list)
    saved_to: str | None = None


def _metrics_rows(scored: DataFrame, by: list[str]) -> list[dict]:
    m = EV.classification_metrics(scored.withColumnRenamed("probability", "y_prob").withColumnRenamed("prediction", "y_pred"), by)
    auc = EV.roc_auc(scored.withColumnRenamed("probability", "y_prob"), by)
    games = (F.col("positives") + F.col("negatives")).alias("games")
    return [r.asDict() for r in m.join(auc, by).select(*by, games, *METRICS).collect()]


def saved_metrics(metrics: list[dict], model: str) -> dict[str, float | None]:
    """A model's metrics as ``<split>_<metric>``, as they are saved with it."""
    return {f"{r['split']}_{m}": r[m] for r in metrics if r["model"] == model for m in METRICS}


def run_training(spark: SparkSession, root: str, out_dir: str | None = None, profile: bool = True,
                 settings: dict[str, dict] | None = None, classifiers: dict[str, Estimator] | None = None) -> TrainingRun:
    """Profile, split, clean, train the four models and the caller's
    ``classifiers``, pick the best by validation AUC (earlier model wins ties),
    score the test split, save the best model and write a JSON summary.
    ``settings`` replace parameters of the tree models."""
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out_dir = out_dir or scratch_path(spark, "training")
    table = _split(spark, root)
    train = _train(table).cache()
    models = fit_all(train, settings, classifiers)
    val = None
    for name, model in models.items():
        s = _scored(model, table.where(F.col("split") == "validation"), name)
        val = s if val is None else val.unionByName(s)
    val_rows = _metrics_rows(val, ["model", "split"])
    by_model = {r["model"]: r for r in val_rows}

    def key(name: str):
        auc = by_model.get(name, {}).get("roc_auc")
        return (auc is not None, auc if auc is not None else 0.0, -list(models).index(name))

    best = max(models, key=key)
    test_rows = _metrics_rows(_scored(models[best], table.where(F.col("split") == "test"), best), ["model", "split"])
    metrics = val_rows + test_rows
    C.save(models[best], out_dir, best, FEATURES, saved_metrics(metrics, best))
    if profile:
        # The profile informs readers of the model; a failed one is reported and doesn't undo the training.
        try:
            feature_table_profile(spark, root).write.mode("overwrite").parquet(f"{out_dir}/profile")
        except PySparkException:
            log.exception("the training table's profile was not saved")
    run = TrainingRun(run_time=run_time, best=best, models=models, metrics=metrics, saved_to=out_dir)
    summary_table(spark, run).coalesce(1).write.mode("overwrite").json(f"{out_dir}/summary")
    return run


_RUNS: dict[tuple[str, str], tuple[int, TrainingRun]] = {}


def training_run(spark: SparkSession, root: str) -> TrainingRun:
    """The latest training run of ``root`` in this Spark application.

    The jobs that need the selected model (scoring, summaries, split metrics,
    predictions) share it; once a landed file changes, the next job trains anew.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    version = training_version(spark, root)
    if key not in _RUNS or _RUNS[key][0] != version:
        _RUNS[key] = version, run_training(spark, root)
    return _RUNS[key][1]


def summary_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    rows = [
        (run.run_time, run.best, r["model"], r["split"], m, None if r[m] is None else float(r[m]))
        for r in run.metrics for m in METRICS
    ]
    return spark.createDataFrame(
        rows, "run_time timestamp, best_model string, model string, split string, metric string, value double"
    )


def train_and_select(spark: SparkSession, root: str) -> DataFrame:
    run = training_run(spark, root)
    rows = [(r["model"], r["split"], *[None if r[m] is None else float(r[m]) for m in METRICS], r["model"] == run.best)
            for r in run.metrics]
    return spark.createDataFrame(
        rows, "model string, split string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, is_best boolean"
    )


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    """The saved JSON summary of a training run, read back."""
    run = training_run(spark, root)
    return spark.read.schema(
        "run_time timestamp, best_model string, model string, split string, metric string, value double"
    ).json(f"{run.saved_to}/summary")


def split_evaluation(spark: SparkSession, root: str, split: str = "test") -> DataFrame:
    """Score one named split with the selected model and record its metrics."""
    run = training_run(spark, root)
    table = _split(spark, root)
    scored = _scored(run.models[run.best], table.where(F.col("split") == split), run.best)
    s = scored.withColumnRenamed("probability", "y_prob").withColumnRenamed("prediction", "y_pred")
    m = EV.classification_metrics(s, ["model", "split"]).join(EV.roc_auc(s, ["model", "split"]), ["model", "split"])
    ll = EV.log_loss(s, ["model", "split"])
    return m.join(ll, ["model", "split"]).select(
        "split", "model", F.col("n").cast("long").alias("n"), "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"
    )


def prediction_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Why the boosted trees score every game as they do: each feature's contribution, ranked."""
    return explain_boosted(training_run(spark, root).models["boosted_trees"], _split(spark, root), ["game_id"])


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Every model of the training run scores the test split the same before
    saving and after loading."""
    table = _split(spark, root)
    test = table.where(F.col("split") == "test")
    out = None
    base = scratch_path(spark, "models")
    run = training_run(spark, root)
    models = run.models
    for name in C.MODELS:
        model = models[name]
        before = C.score(model, test, ["game_id"]).withColumnRenamed("probability", "prob_before").drop("prediction")
        target = C.save(model, f"{base}/{name}", name, FEATURES, saved_metrics(run.metrics, name))
        loaded, meta = C.load_kind(target)
        after = C.score(loaded, test, ["game_id"]).withColumnRenamed("probability", "prob_after").drop("prediction")
        part = before.join(after, "game_id").select(F.lit(meta["model"]).alias("model"), "game_id", "prob_before", "prob_after")
        out = part if out is None else out.unionByName(part)
    return out


def score_games(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score the test split with a saved model (trained and saved first when no folder is given)."""
    model_dir = model_dir or training_run(spark, root).saved_to
    model, _ = C.load(model_dir)
    test = _split(spark, root).where(F.col("split") == "test")
    return C.score(model, test, ["game_id"])


def cross_validate(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-fold cross-validation of the two baseline models on the cleaned train split."""
    table = _split(spark, root)
    train = _train(table)
    clean = C.cleaning(FEATURES).fit(train)
    folded = cut_lineage(stratified_folds(clean.transform(train), LABEL, "game_id", k, seed))
    parts = None
    for name in ("logistic_regression", "naive_bayes"):
        for fold in range(k):
            model = C.fit_model(name, folded.where(F.col("fold") != fold), FEATURES, LABEL, cleaned=True)
            s = C.score(model, folded.where(F.col("fold") == fold), ["game_id", LABEL])
            s = s.select(F.lit(name).alias("model"), F.lit(fold).alias("fold"), F.col("probability").alias("y_prob"),
                         F.col("prediction").alias("y_pred"), F.col(LABEL).cast("int").alias("y_true"))
            parts = s if parts is None else parts.unionByName(s)
    by = ["model", "fold"]
    per_fold = EV.classification_metrics(parts, by).join(EV.roc_auc(parts, by), by)
    long = per_fold.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS
    ])))
    return long.groupBy("model", "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


# Search grids of the two tree families under MLlib parameter names:
# "unlimited depth" is MLlib's depth cap of 30,
# "all features" is "all", the column share is a feature-subset fraction, and
# minimum split and minimum child weight act through the leaf minimum.
FOREST_GRID = {
    "numTrees": [50, 100, 200, 300],
    "maxDepth": [5, 10, 15, 20, 30],
    "minSplit": [2, 5, 10],
    "minInstancesPerNode": [1, 2, 4],
    "featureSubsetStrategy": ["sqrt", "log2", "all"],
}
BOOST_GRID = {
    "maxDepth": [3, 5, 7, 9],
    "stepSize": [0.01, 0.05, 0.1, 0.2],
    "maxIter": [50, 100, 200, 300],
    "minChildWeight": [1, 3, 5],
    "subsamplingRate": [0.8, 0.9, 1.0],
    "featureSubsetStrategy": ["0.8", "0.9", "1.0"],
    "minInfoGain": [0.0, 0.1, 0.2],
}


def draw_settings(grid: dict, draws: int, seed: int) -> list[dict]:
    """``draws`` distinct grid points, sampled with a fixed seed."""
    keys = list(grid)
    sizes = [len(grid[k]) for k in keys]
    total = 1
    for s in sizes:
        total *= s
    picks = random.Random(seed).sample(range(total), min(draws, total))
    out = []
    for idx in picks:
        setting = {}
        for k, s in zip(keys, sizes):
            setting[k] = grid[k][idx % s]
            idx //= s
        out.append(setting)
    return out


def mllib_params(model: str, setting: dict) -> dict:
    """Map a search setting onto MLlib tree parameters (min split and min child
    weight have no exact MLlib equivalent and act through the leaf minimum)."""
    if model == "random_forest":
        return {
            "numTrees": setting["numTrees"], "maxDepth": setting["maxDepth"],
            "minInstancesPerNode": max(setting["minInstancesPerNode"], setting["minSplit"] // 2),
            "featureSubsetStrategy": setting["featureSubsetStrategy"],
        }
    return {
        "maxDepth": setting["maxDepth"], "stepSize": setting["stepSize"], "maxIter": setting["maxIter"],
        "minInstancesPerNode": setting["minChildWeight"], "subsamplingRate": setting["subsamplingRate"],
        "featureSubsetStrategy": setting["featureSubsetStrategy"], "minInfoGain": setting["minInfoGain"],
    }


def search_settings(train: DataFrame, draws: int = 50, folds: int = 5, seed: int = 42, parallelism: int = 16) -> list[tuple]:
    """(model, draw, setting as JSON, mean AUC, best of its family) of a seeded random search over each tree family's grid.

    Folds are the stratified folds of ``train``; MLlib's ``CrossValidator``
    fits the draws of a fold concurrently (``parallelism``) and scores exact
    AUC (``numBins=0``).
    """
    clean = C.cleaning(FEATURES).fit(train)
    data, n = C.with_weights(clean.transform(train).withColumn("label", C.label_double(LABEL)), LABEL)
    data = cut_lineage(stratified_folds(data, LABEL, "game_id", folds, seed))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")

    def search(family: str, grid: dict) -> list[tuple]:
        settings = draw_settings(grid, draws, seed)
        est = C.classifier(family, n)
        maps = [{est.getParam(k): v for k, v in mllib_params(family, setting).items()} for setting in settings]
        cv = CrossValidator(
            estimator=Pipeline(stages=[assembler, est]),
            estimatorParamMaps=maps,
            evaluator=BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0),
            foldCol="fold", numFolds=folds, parallelism=parallelism, seed=seed,
        )
        means = list(cv.fit(data).avgMetrics)
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        return [(family, i + 1, json.dumps(setting, sort_keys=True), float(means[i]), i == best)
                for i, setting in enumerate(settings)]

    # The two families are independent searches; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = [pool.submit(search, "random_forest", FOREST_GRID), pool.submit(search, "boosted_trees", BOOST_GRID)]
        return [row for part in parts for row in part.result()]


def random_search(spark: SparkSession, root: str, draws: int = 50, folds: int = 5, seed: int = 42) -> DataFrame:
    """The settings tried for each tree family on the train split, with their mean fold AUC."""
    rows = search_settings(_train(_split(spark, root)), draws, folds, seed)
    return spark.createDataFrame(rows, "model string, draw int, params string, mean_auc double, is_best boolean")


def tuned_training_run(spark: SparkSession, root: str, tune: bool = True, draws: int = 50, folds: int = 5, seed: int = 42,
                       classifiers: dict[str, Estimator] | None = None, out_dir: str | None = None) -> DataFrame:
    """Tune the tree models on the train split, train them beside the baselines and the caller's ``classifiers``, and save the best.

    One row per model on the validation split, and one for the best on the
    test split. The tuned models are refitted on the whole train split. The
    folder of results also gets the table's profile, the cross-validated
    metrics of the two baselines and a JSON summary.
    """
    out_dir = out_dir or scratch_path(spark, "tuned")
    found = search_settings(_train(_split(spark, root)), draws, folds, seed) if tune else []
    chosen = {model: params for model, _, params, _, best in found if best}
    run = run_training(spark, root, out_dir, settings={m: mllib_params(m, json.loads(p)) for m, p in chosen.items()}, classifiers=classifiers)
    cross_validate(spark, root, folds, seed).write.mode("overwrite").parquet(f"{out_dir}/cross_validation")
    rows = [(r["model"], r["split"], chosen.get(r["model"], "default"), r["games"], *(r[m] for m in METRICS), r["model"] == run.best)
            for r in run.metrics]
    return spark.createDataFrame(
        rows, "model string, split string, params string, games long, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, is_best boolean")


def default_prediction_date(spark: SparkSession, root: str) -> dt.date:
    """The day before the first scheduled game after the last played game date."""
    logs = read_table(spark, root, "game_logs")
    last = logs.agg(F.max(F.to_date("GAME_DATE")).alias("d")).first()["d"]
    cur = schedule_current(read_table(spark, root, "schedule"))
    nxt = cur.where((F.col("GAME_STATUS_ID") == 1) & (F.col("game_date") > F.lit(last))).agg(
        F.min("game_date").alias("d")
    ).first()["d"]
    return (nxt or last + dt.timedelta(days=1)) - dt.timedelta(days=1)


def fixtures_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    cur = schedule_current(read_table(spark, root, "schedule"))
    return cur.where((F.col("GAME_STATUS_ID") == 1) & (F.col("game_date") == F.lit(day))).select(
        "GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID"
    )


def predict_tomorrow(spark: SparkSession, root: str, as_of: dt.date | None = None, model_dir: str | None = None,
                     export_dir: str | None = None, update_store: str | None = None) -> DataFrame:
    """Score tomorrow's scheduled games with the saved best model, each team's
    form taken from strictly before the game date, and export them as CSV.
    With ``update_store`` the daily update for ``as_of`` runs first."""
    as_of = as_of or default_prediction_date(spark, root)
    if update_store:
        run_daily_update(spark, root, update_store, as_of)
    fixtures = fixtures_on(spark, root, as_of + dt.timedelta(days=1))
    sides = fixtures.select(
        "GAME_ID", "game_date",
        F.explode(F.array(
            F.struct(F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.lit(1).alias("is_home")),
            F.struct(F.col("VISITOR_TEAM_ID").alias("TEAM_ID"), F.lit(0).alias("is_home")),
        )).alias("s"),
    ).select("GAME_ID", "game_date", "s.*")
    form = FM.team_form(team_games(read_table(spark, root, "game_logs")))
    sided = M.asof_latest_before(sides, form, "TEAM_ID", "game_date", "game_date", "GAME_ID", M.FORM_VALUES)
    paired = M.pair_sides(sided, "GAME_ID", "is_home", F.col("form"))
    cols = M.matchup_columns()
    feats = paired.select("GAME_ID", *[cols[c].alias(c) for c in M.MATCHUP_FEATURES])
    model_dir = model_dir or training_run(spark, root).saved_to
    model, _ = C.load(model_dir)
    scored = C.score(model, feats, ["GAME_ID"])
    out = fixtures.join(scored, "GAME_ID").select(
        "GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "probability", "prediction"
    )
    export_dir = export_dir or scratch_path(spark, "predictions")
    out.write.mode("overwrite").option("header", True).csv(export_dir)
    return out
