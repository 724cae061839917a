"""How far each column of later rows has moved from the training rows, month by month.

The distance is the largest gap between the two cumulative distributions. A
month's distribution only steps at its own values, so the gap is looked for
there and just below, where running counts give both distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordering import running_sums
from courtside.session import cut_lineage


def monthly_drift(rows: DataFrame, series: list[str], date: str = "game_date", split: str = "split") -> DataFrame:
    """One row per column of ``series`` and month with rows outside the 'train' split.

    ``drift`` compares the values that aren't missing (null or NaN) and is null if either side
    has none; ``drifted`` says whether it exceeds what chance gives equal distributions in 5 of 100 cases.
    """
    month = F.when(F.col(split) != "train", F.trunc(date, "month"))
    named = F.array(*[F.struct(F.lit(c).alias("series"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in series])
    long = rows.where((F.col(split) == "train") | F.col(date).isNotNull()).select(month.alias("month"), F.inline(named))
    counts = cut_lineage(long.groupBy("series", "month", "value").agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    totals = counts.groupBy("series", "month").agg(F.sum("n").alias("games"), F.sum(known).alias("known"))
    train = totals.where("month is null").select("series", F.col("games").alias("train_games"), F.col("known").alias("train_known"))
    months = totals.where("month is not null").join(train, "series", "left")

    values = counts.where("value is not null")
    in_train = values.groupBy("series", "value").agg(F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("t"))
    steps = running_sums(values.where("month is not null"), ["series", "month"], ["value"], ["n"]).join(
        running_sums(in_train, ["series"], ["value"], ["t"]), ["series", "value"]).join(months, ["series", "month"])
    gap = F.greatest(
        F.abs(F.col("n_cum") / F.col("known") - F.col("t_cum") / F.col("train_known")),
        F.abs((F.col("n_cum") - F.col("n")) / F.col("known") - (F.col("t_cum") - F.col("t")) / F.col("train_known")))
    drift = steps.where("train_known > 0").groupBy("series", "month").agg(F.max(gap).alias("drift"))
    return months.join(drift, ["series", "month"], "left").select(
        "series", "month", "games", (100 * (1 - F.col("known") / F.col("games"))).alias("missing_pct"),
        (100 * (1 - F.col("train_known") / F.col("train_games"))).alias("train_missing_pct"), "drift",
        F.when(F.col("drift").isNotNull(), F.col("drift") > 1.36 * F.sqrt(F.try_divide(F.lit(1), "known") + F.try_divide(F.lit(1), "train_known"))).alias("drifted"))
