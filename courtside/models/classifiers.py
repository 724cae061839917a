"""The four game classifiers, their cleaning, and saving and loading them.

Every candidate is one ``pyspark.ml`` pipeline: train-fitted mean fill and IQR
clipping, an optional train-fitted standardization (linear and Bayes models
only), a vector assembler and the MLlib classifier. Each fit is a series of
distributed jobs over the cached training rows; only model parameters and
statistics reach the driver.

Each model, and how its objective maps onto MLlib:

* ``logistic_regression``: class-weighted (n / (2 * class count)) L2 logistic
  regression minimising sum(w * log loss) + 0.5 * |beta|^2. MLlib minimises the
  weighted mean loss plus regParam / 2 * |beta|^2, so regParam = 1 / sum(w).
* ``naive_bayes``: Gaussian naive Bayes, unweighted.
* ``random_forest``: 100 trees, depth 10, at least 2 rows per leaf, sqrt of
  the feature count per split, balanced class weights, seed 42. MLlib bins
  continuous features and has no minimum split size, so trees differ from
  other libraries' forests.
* ``boosted_trees``: 100 rounds, depth 6, step 0.1, logistic loss, positives
  weighted negatives / positives, seed 42, no early stopping.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.prep import ImputeClip, ImputeClipModel, Standardize

MODELS = ["logistic_regression", "naive_bayes", "random_forest", "boosted_trees"]
ENSEMBLES = {"random_forest", "boosted_trees"}
ROWS_PER_TASK = 20_000
"""Fits take hundreds of passes, and every task of a pass costs time and reports to the driver, so none gets fewer rows than this without need."""


def label_double(label: str) -> F.Column:
    return F.col(label).cast("double")


def with_weights(train: DataFrame, label: str) -> tuple[DataFrame, float]:
    """Add ``weight`` (balanced) and ``boost_weight`` (negatives / positives on
    positives) from the class counts of ``train``; returns the weight sum."""
    counts = {r[0]: r[1] for r in train.groupBy(label_double(label)).count().collect()}
    n = sum(counts.values())
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    balanced = {k: n / (2.0 * v) for k, v in counts.items()}
    y = label_double(label)
    out = train.withColumn(
        "weight", F.when(y == 1.0, F.lit(balanced.get(1.0, 1.0))).otherwise(F.lit(balanced.get(0.0, 1.0)))
    ).withColumn("boost_weight", F.when(y == 1.0, F.lit(neg / pos if pos else 1.0)).otherwise(F.lit(1.0)))
    return out, float(n)


def classifier(name: str, n_weighted: float, params: dict | None = None):
    params = params or {}
    if name == "logistic_regression":
        return LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / max(n_weighted, 1.0),
            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10,
        )
    if name == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")
    if name == "random_forest":
        base = dict(numTrees=100, maxDepth=10, minInstancesPerNode=2, featureSubsetStrategy="sqrt", seed=42)
        base.update(params)
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", **base)
    if name == "boosted_trees":
        base = dict(maxIter=100, maxDepth=6, stepSize=0.1, lossType="logistic", seed=42)
        base.update(params)
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="boost_weight", **base)
    raise ValueError(f"unknown model {name!r}")


def _bound(estimator: Estimator) -> Estimator:
    return estimator.copy({estimator.featuresCol: "features", estimator.labelCol: "label"})


def cleaning(features: list[str]) -> ImputeClip:
    return ImputeClip(inputCols=features, strategy="mean", outliers="clip")


def fit_model(name: str, train: DataFrame, features: list[str], label: str, params: dict | None = None,
              cleaned: bool = False, estimator: Estimator | None = None) -> PipelineModel:
    """Fit the full pipeline of model ``name`` on ``train``.

    With ``cleaned`` the rows are already filled and clipped, so the pipeline
    leaves cleaning out (as cross-validation folds do). ``estimator`` is a
    classifier of the caller's own, of any kind that gives probabilities; it
    gets the cleaned features, and may use the column ``weight``.
    """
    data, n = with_weights(train.withColumn("label", label_double(label)), label)
    stages = [] if cleaned else [cleaning(features)]
    if name in ("logistic_regression", "naive_bayes"):
        stages.append(Standardize(inputCols=features))
    stages += [VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
               classifier(name, n, params) if estimator is None else _bound(estimator)]
    return Pipeline(stages=stages).fit(data.coalesce(1 + int(n) // ROWS_PER_TASK))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``probability`` of a positive label and ``prediction`` (probability >= 0.5)."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))


def final_stage(model: PipelineModel):
    return model.stages[-1]


def cleaning_stage(model: PipelineModel) -> ImputeClipModel | None:
    first = model.stages[0]
    return first if isinstance(first, ImputeClipModel) else None


def save(model: PipelineModel, path: str, name: str, features: list[str], metrics: dict, params: dict | None = None) -> str:
    """Save the pipeline (cleaning, scaler, assembler, classifier) and a metadata
    record (model name, feature names, parameters, metrics) under ``path``:
    ``<path>/ensemble`` for tree models, ``<path>/baseline`` otherwise."""
    spark = SparkSession.getActiveSession()
    kind = "ensemble" if name in ENSEMBLES else "baseline"
    target = f"{path.rstrip('/')}/{kind}"
    model.write().overwrite().save(f"{target}/pipeline")
    stage = final_stage(model)
    meta = {
        "model": name,
        "features": features,
        "params": {p.name: str(v) for p, v in stage.extractParamMap().items()} | (params or {}),
        "metrics": metrics,
    }
    for value, place in ((json.dumps(meta), f"{target}/metadata"), (kind, f"{path.rstrip('/')}/current")):
        spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").text(place)
    return target


def load(path: str) -> tuple[PipelineModel, dict]:
    """Load the model that was saved last under ``path``, of either family."""
    spark = SparkSession.getActiveSession()
    kind = spark.read.text(f"{path.rstrip('/')}/current").first()[0]
    return load_kind(f"{path.rstrip('/')}/{kind}")


def load_kind(path: str) -> tuple[PipelineModel, dict]:
    """Load a model saved directly at ``path`` (its ``pipeline`` and ``metadata``)."""
    spark = SparkSession.getActiveSession()
    model = PipelineModel.load(f"{path.rstrip('/')}/pipeline")
    meta = json.loads(spark.read.text(f"{path.rstrip('/')}/metadata").first()[0])
    return model, meta
