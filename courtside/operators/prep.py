"""Cleaning and feature preparation fitted on training rows, applied anywhere.

The fitted pieces are ``pyspark.ml`` estimators and models whose learned values
(fill values, fences, scales, kept columns) are model params, so they save and
load with Spark's own ML persistence and slot into a ``Pipeline``. Fitting is a
single wide aggregate per step; applying is a projection or a filter.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.ordering import exact_quantiles, global_row_number
from courtside.operators.quality import fences, is_missing


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null stays null (unlike least/greatest)."""
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


class _FitState(Params):
    state = Param(Params._dummy(), "state", "fitted values as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class ImputeClip(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values, then clip to the interquartile fences.

    ``strategy``: 'mean' or 'median' of the non-null training values, or
    'none'. Fill values are learned for every input column, with or without
    training nulls. ``outliers``: 'clip' to [Q1 - 1.5 IQR, Q3 + 1.5 IQR] of the
    filled training values, or 'none'. A column whose IQR is 0 is flattened to
    that value, as the fences say.
    """

    strategy = Param(Params._dummy(), "strategy", "mean, median or none", typeConverter=TypeConverters.toString)
    outliers = Param(Params._dummy(), "outliers", "clip or none", typeConverter=TypeConverters.toString)
    exact = Param(Params._dummy(), "exact", "exact quartiles", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, strategy="mean", outliers="clip", exact=True):
        super().__init__()
        self._setDefault(strategy="mean", outliers="clip", exact=True)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ImputeClipModel:
        cols = self.getInputCols()
        strategy = self.getOrDefault(self.strategy)
        fill: dict[str, float | None] = {}
        if strategy == "mean":
            fill = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
        elif strategy == "median":
            fill = {c: q and q[0] for c, q in exact_quantiles(df, {c: F.col(c) for c in cols}, [0.5]).items()}
        bounds: dict[str, list[float] | None] = {}
        if self.getOrDefault(self.outliers) == "clip":
            filled = {c: F.coalesce(F.col(c), F.lit(fill.get(c))) for c in cols}
            fit = fences(df, cols, self.getOrDefault(self.exact), values=filled)
            bounds = {c: (list(fit[c][2:]) if fit[c] else None) for c in cols}
        model = ImputeClipModel(inputCols=cols, state=json.dumps({"fill": fill, "bounds": bounds}))
        return model


class ImputeClipModel(Model, HasInputCols, _FitState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fill_values(self) -> dict:
        return self._state()["fill"]

    @property
    def bounds(self) -> dict:
        return self._state()["bounds"]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        out = {}
        for c in self.getInputCols():
            x = F.col(c)
            if st["fill"].get(c) is not None:
                x = F.coalesce(x, F.lit(st["fill"][c]))
            b = st["bounds"].get(c)
            if b:
                x = clip(x, b[0], b[1])
            out[c] = x
        return df.withColumns(out)


class IqrRemove(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learn fences column after column, each on the rows kept by the previous
    ones (nulls dropped), and later keep rows inside every fence."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> IqrRemoveModel:
        bounds = {}
        rows = df
        for c in self.getInputCols():
            rows = rows.where(F.col(c).isNotNull())
            b = fences(rows, [c])[c]
            if b is None:
                bounds[c] = None
                continue
            bounds[c] = [b[2], b[3]]
            rows = rows.where(F.col(c).between(b[2], b[3]))
        return IqrRemoveModel(inputCols=self.getInputCols(), state=json.dumps({"bounds": bounds}))


class IqrRemoveModel(Model, HasInputCols, _FitState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for c, b in self._state()["bounds"].items():
            cond = cond & F.col(c).isNotNull()
            if b:
                cond = cond & F.col(c).between(b[0], b[1])
        return df.where(cond)


class Standardize(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population std of the training values; a std of 0 scales by 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardizeModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        scale = {c: [row[f"m_{c}"], row[f"s_{c}"] if row[f"s_{c}"] else 1.0] for c in cols}
        return StandardizeModel(inputCols=cols, state=json.dumps({"scale": scale}))


class StandardizeModel(Model, HasInputCols, _FitState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def scale(self) -> dict:
        return self._state()["scale"]

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.scale
        return df.withColumns({c: (F.col(c) - F.lit(s[c][0])) / F.lit(s[c][1]) for c in self.getInputCols()})


class FeatureSelector(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Keep features by |Pearson r| with the label, sample variance, or a given
    importance table, each strictly above ``threshold``. An unknown method, or
    'importance' without importances, keeps every feature."""

    method = Param(Params._dummy(), "method", "correlation, variance or importance", typeConverter=TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "keep scores above this", typeConverter=TypeConverters.toFloat)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    importances = Param(Params._dummy(), "importances", "feature importances as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, method="correlation", threshold=0.05, labelCol="label", importances=None):
        super().__init__()
        self._setDefault(method="correlation", threshold=0.05, labelCol="label")
        self._set(**self._input_kwargs)

    def scores(self, df: DataFrame) -> DataFrame:
        """One row per feature: score and whether it is kept."""
        cols = self.getInputCols()
        method = self.getOrDefault(self.method)
        thr = self.getOrDefault(self.threshold)
        y = F.col(self.getOrDefault(self.labelCol)).cast("double")
        if method == "correlation":
            exprs = [
                F.try_divide(F.regr_sxy(y, F.col(c)), F.sqrt(F.regr_sxx(y, F.col(c)) * F.regr_syy(y, F.col(c)))).alias(c)
                for c in cols
            ]
        elif method == "variance":
            exprs = [F.var_samp(F.col(c)).alias(c) for c in cols]
        else:
            imp = json.loads(self.getOrDefault(self.importances)) if self.isSet(self.importances) else None
            keep_all = imp is None or method != "importance"
            rows = [(c, None if imp is None else float(imp.get(c, 0.0))) for c in cols]
            out = df.sparkSession.createDataFrame(rows, "feature string, score double")
            kept = F.lit(True) if keep_all else F.coalesce(F.col("score") > thr, F.lit(False))
            return out.withColumn("kept", kept)
        wide = df.agg(*exprs)
        structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score")) for c in cols]
        long = wide.select(F.inline(F.array(*structs)))
        return long.withColumn("kept", F.coalesce(F.abs(F.col("score")) > thr, F.lit(False)))

    def _fit(self, df: DataFrame) -> FeatureSelectorModel:
        kept = [r["feature"] for r in self.scores(df).where("kept").select("feature").collect()]
        return FeatureSelectorModel(inputCols=self.getInputCols(), state=json.dumps({"kept": kept}))


class FeatureSelectorModel(Model, HasInputCols, _FitState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def kept(self) -> list[str]:
        return self._state()["kept"]

    def _transform(self, df: DataFrame) -> DataFrame:
        drop = [c for c in self.getInputCols() if c not in self.kept]
        return df.drop(*drop)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN in floating columns) in any of ``columns``."""
    columns = columns or df.columns
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def chronological_split(df: DataFrame, date_col: str, key_col: str, train: float = 0.7,
                        validation: float = 0.15, test: float = 0.15) -> DataFrame:
    """Tag rows 'train', 'validation' or 'test' by position in (date, key) order.

    The first ``floor(n * train)`` rows train and the next
    ``floor(n * validation)`` validate (double products, truncated); the rest
    test. The position is a distributed row number, not a single-task window.
    """
    if abs(train + validation + test - 1.0) > 0.01:
        raise ValueError(f"split shares must sum to 1, got {train + validation + test}")
    n = df.count()
    n_train = int(n * train)
    n_val = int(n * validation)
    ranked = global_row_number(df, [date_col, key_col], name="_pos")
    split = (
        F.when(F.col("_pos") <= n_train, "train")
        .when(F.col("_pos") <= n_train + n_val, "validation")
        .otherwise("test")
    )
    return ranked.withColumn("split", split).drop("_pos")


def stratified_folds(df: DataFrame, label_col: str, key_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled stratified folds: within each label, rows ordered by a seeded
    hash of the key take folds 0..k-1 in turn, so fold sizes differ by at most
    one per class and the assignment depends only on seed, key and label."""
    order = [F.xxhash64(F.lit(seed), F.col(key_col)), F.col(key_col)]
    ranked = global_row_number(df.withColumn("_h", order[0]), ["_h", key_col], part=[label_col], name="_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos", "_h")


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Balanced weight n / (2 * class count) and the boosting weight for
    positives (negatives / positives; 1.0 for negatives)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("games"))
    # One row per class: a bounded window over the whole (tiny) count table.
    everything = Window.partitionBy(F.lit(0))
    positive = F.col(label_col).cast("boolean")
    n = F.sum("games").over(everything)
    pos = F.sum(F.when(positive, F.col("games"))).over(everything)
    neg = F.sum(F.when(~positive, F.col("games"))).over(everything)
    return counts.select(
        label_col, "games",
        (n / (2 * F.col("games"))).alias("balanced_weight"),
        F.when(positive, F.try_divide(neg.cast("double"), pos)).otherwise(F.lit(1.0)).alias("boost_weight"),
    )
