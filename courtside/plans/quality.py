"""Profiling and cleaning jobs over the landed tables and the training table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import prep as PR
from courtside.operators.drift import monthly_drift
from courtside.operators import quality as Q
from courtside.operators.labels import LABEL
from courtside.operators.matchups import MATCHUP_FEATURES
from courtside.operators.ordering import forward_fill
from courtside.operators.team_games import KEY
from courtside.plans.features import training_table
from courtside.sources.schemas import GAME_LOGS
from courtside.sources.tables import landed_version, read_table
from courtside.session import cut_lineage, scratch_path

CUTOFF = dt.date(2023, 10, 1)
IMPUTED = ["OREB", "DREB", "TOV", "PF", "PLUS_MINUS", "FG3A", "FG3_PCT"]


def team_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """League-list rows, one per team and game (latest fetch), original columns."""
    logs = read_table(spark, root, "game_logs")
    row = F.struct(*[F.col(c) for c in ["fetched_at"] + [c for c in logs.columns if c not in (*KEY, "fetched_at")]])
    return logs.groupBy(*KEY).agg(F.max(row).alias("r")).select(*KEY, "r.*").select(*logs.columns)


def double_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name not in exclude]


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.column_profile(read_table(spark, root, "game_logs"))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_values(read_table(spark, root, "plays"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_rows({t: read_table(spark, root, t) for t in ("game_logs", "plays", "schedule", "box_players")})


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return Q.iqr_outliers(read_table(spark, root, "box_players")).select(
        "column_name", "outliers", "outlier_pct", "lower", "upper"
    )


def approx_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Fences from approximate quartiles (rank error well under 1%), exact outlier counts."""
    return Q.iqr_outliers(read_table(spark, root, "plays"), exact=False, only_with_outliers=False).select(
        "column_name", "q1", "q3", "lower", "upper", "outliers"
    )


def value_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.value_ranges(read_table(spark, root, "game_logs"))


def _fit_rows(df: DataFrame, cutoff: dt.date) -> DataFrame:
    return df.where(F.to_date("GAME_DATE") < F.lit(cutoff))


def fit_impute_clip(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> PR.ImputeClipModel:
    rows = team_game_rows(spark, root)
    cols = double_columns(rows, exclude=("MIN",))
    return PR.ImputeClip(inputCols=cols, strategy="mean", outliers="clip").fit(_fit_rows(rows, cutoff))


def mean_impute_clip(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF, save_to: str | None = None) -> DataFrame:
    """Training-season mean fill and IQR clipping applied to every team-game.

    The fitted fill values and bounds are saved, to clean later games the same way
    (``ImputeClipModel.load``).
    """
    model = fit_impute_clip(spark, root, cutoff)
    model.write().overwrite().save(save_to or scratch_path(spark, "cleaning"))
    return model.transform(team_game_rows(spark, root)).select(*KEY, "PTS", *IMPUTED)


def median_impute(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    rows = team_game_rows(spark, root)
    model = PR.ImputeClip(inputCols=double_columns(rows), strategy="median", outliers="none").fit(_fit_rows(rows, cutoff))
    return model.transform(rows).select(*KEY, *IMPUTED)


def forward_fill_impute(spark: SparkSession, root: str) -> DataFrame:
    """Nulls take the previous row's value in (date, game, team) order over the whole table, then 0."""
    rows = team_game_rows(spark, root)
    filled = forward_fill(rows, [F.to_date("GAME_DATE"), "GAME_ID", "TEAM_ID"], double_columns(rows))
    return filled.select(*KEY, *IMPUTED)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return PR.drop_incomplete(team_game_rows(spark, root), GAME_LOGS.names).select(*KEY, "WL", "PTS", "PLUS_MINUS")


def iqr_remove(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF,
               columns: tuple[str, ...] = ("PTS", "PLUS_MINUS", "TOV")) -> DataFrame:
    rows = team_game_rows(spark, root)
    model = PR.IqrRemove(inputCols=list(columns)).fit(_fit_rows(rows, cutoff))
    return model.transform(rows).select(*KEY, "PTS", "PLUS_MINUS", "TOV")


_SPLITS: dict[tuple[str, str], tuple[int, DataFrame]] = {}


def training_version(spark: SparkSession, root: str) -> int:
    """Changes when the tables behind the training table do."""
    return landed_version(spark, root, ("game_logs", "plays"))


def split_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table with its chronological split, shared by the preparation
    and model jobs of an application until a landed file changes."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    version = training_version(spark, root)
    if key not in _SPLITS or _SPLITS[key][0] != version:
        table = training_table(spark, root)
        _SPLITS[key] = version, cut_lineage(PR.chronological_split(table, "game_date", "game_id"))
    return _SPLITS[key][1]


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return split_training_table(spark, root).select("game_id", "game_date", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, shares and date span per split and overall."""
    t = split_training_table(spark, root)
    both = t.unionByName(t.withColumn("split", F.lit("all")))
    counts = both.groupBy("split", LABEL).agg(
        F.count(F.lit(1)).alias("games"), F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date")
    )
    totals = both.groupBy("split").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("game_date").alias("_first"), F.max("game_date").alias("_last")
    )
    return counts.join(totals, "split").select(
        "split", LABEL, "games", (F.col("games") / F.col("_rows")).alias("share"),
        F.col("_first").alias("first_date"), F.col("_last").alias("last_date"),
    )


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_training_table(spark, root).where(F.col("split") == "train")


def correlation_selection(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    t = train_rows(spark, root)
    sel = PR.FeatureSelector(inputCols=MATCHUP_FEATURES, method="correlation", threshold=threshold, labelCol=LABEL)
    return sel.scores(t)


def variance_selection(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    t = train_rows(spark, root)
    sel = PR.FeatureSelector(inputCols=MATCHUP_FEATURES, method="variance", threshold=threshold, labelCol=LABEL)
    return sel.scores(t)


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return PR.stratified_folds(train_rows(spark, root), LABEL, "game_id", k, seed).select("game_id", LABEL, "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return PR.class_weights(train_rows(spark, root), LABEL)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Train-mean fill, then scale by train mean and population std, on every split."""
    t = split_training_table(spark, root)
    train = t.where(F.col("split") == "train")
    fill = PR.ImputeClip(inputCols=MATCHUP_FEATURES, strategy="mean", outliers="none").fit(train)
    scale = PR.Standardize(inputCols=MATCHUP_FEATURES).fit(fill.transform(train))
    return scale.transform(fill.transform(t)).select("game_id", "split", "combined_pace", "momentum_diff", "win_pct_diff")


def feature_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, ranges, spread and outliers of every feature, from the shared training table."""
    t = split_training_table(spark, root)
    prof = Q.column_profile(t, columns=double_columns(t))
    return prof.select("column_name", "missing", "missing_pct", "min", "max", "mean", "std", "lower", "upper", "outliers")


def drift_monitor(spark: SparkSession, root: str, alerts: str | None = None) -> DataFrame:
    """How far features and label have moved from the training data each month; drifted ones are also written to ``alerts``, a new folder."""
    table = split_training_table(spark, root)
    series = [f.name for f in table.schema.fields if f.dataType.typeName() == "double"] + [LABEL]
    report = cut_lineage(monthly_drift(table, series))
    report.where("drifted").write.parquet(alerts or scratch_path(spark, "drift-alerts"))
    return report
