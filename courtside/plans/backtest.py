"""Backtests that retrain as the seasons go on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.models import classifiers as C
from courtside.operators.labels import LABEL
from courtside.operators.matchups import MATCHUP_FEATURES
from courtside.plans.quality import split_training_table
from courtside.session import scratch_path

FITS_AT_ONCE = 8


def retrain_monthly(table: DataFrame, model: str = "logistic_regression", features: list[str] = MATCHUP_FEATURES,
                    out: str | None = None) -> DataFrame:
    """Every game's probability by a model trained only on games from before its month.

    Cleaning, scaling and class weights come from those earlier games too, and a
    feature without a value in them is left out. Games of months before both
    classes have been seen get null. The months' models are independent, so several
    are fitted at once; each month's scores are written to ``out`` as its own partition.
    """
    spark = table.sparkSession
    out = out or scratch_path(spark, "monthly-scores")
    dated = table.withColumn("month", F.trunc("game_date", "month"))
    counts = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(LABEL).alias("positive"), *[F.count(f).alias(f) for f in features])
    before, plan = dict.fromkeys(["rows", "positive", *features], 0), []
    for month in sorted(counts.collect(), key=lambda r: r["month"]):  # one row a month
        plan.append((month["month"], dict(before)))
        before = {k: n + month[k] for k, n in before.items()}

    def score(month, known: dict[str, int]) -> None:
        used = [f for f in features if known[f]]
        rows = dated.where(F.col("month") == F.lit(month))
        if 0 < known["positive"] < known["rows"] and used:
            earlier = dated.where(F.col("game_date") < F.lit(month))
            scored = C.score(C.fit_model(model, earlier, used, LABEL), rows, ["game_id", "game_date", LABEL])
        else:
            scored = rows.select("game_id", "game_date", LABEL, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
        scored.withColumn("train_games", F.lit(known["rows"]).cast("long")).write.mode("overwrite").parquet(f"{out}/month={month}")

    if not plan:
        return dated.select("game_id", "game_date", "month", F.lit(0).cast("long").alias("train_games"), LABEL,
                            F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        for done in [pool.submit(score, *step) for step in plan]:
            done.result()
    return spark.read.parquet(out).select(
        "game_id", "game_date", F.col("month").cast("date").alias("month"), "train_games", LABEL, "probability", "prediction")


def monthly_retrain_backtest(spark: SparkSession, root: str, model: str = "logistic_regression") -> DataFrame:
    """Monthly retraining replayed over all seasons: each month is predicted from the games before it."""
    return retrain_monthly(split_training_table(spark, root), model)
