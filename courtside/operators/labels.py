"""Game labels from per-play score differences.

``diff`` is home minus away after every play. A game is labelled positive when
both sides led by at least ``threshold`` at some point. Largest leads are not
clamped: if the home side leads on every play, ``abs(min(diff))`` still counts
as the away lead, matching the labelling rule the models were trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.scores import margin_value
from courtside.operators.plays import EVENT, GAME, dedupe_events, score_diffs

LABEL = "both_teams_led_5plus"
LABEL_COLUMNS = [LABEL, "home_max_lead", "away_max_lead", "total_lead_changes", "game_volatility_score"]


def with_lead_signs(diffs: DataFrame, game: str = GAME, event: str = EVENT) -> DataFrame:
    """Add ``lead_sign`` (null on ties), the previous non-tied sign and the previous diff."""
    w = Window.partitionBy(game).orderBy(event)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    sign = F.when(F.col("diff") != 0, F.signum("diff"))
    return (
        diffs.withColumn("lead_sign", sign)
        .withColumn("prev_sign", F.last(sign, ignorenulls=True).over(before))
        .withColumn("prev_diff", F.lag("diff").over(w))
    )


def lead_change_flag() -> Column:
    return F.col("lead_sign").isNotNull() & F.col("prev_sign").isNotNull() & (
        F.col("lead_sign") != F.col("prev_sign")
    )


def label_aggregates(threshold: int | Column, clamp: bool = False) -> list[Column]:
    """Label aggregates over ``diff``. With ``clamp`` a side that never led
    gets a largest lead of 0 instead of the unclamped extreme."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    home = F.max("diff").cast("int")
    away = F.abs(F.min("diff")).cast("int")
    if clamp:
        home = F.greatest(home, F.lit(0))
        away = F.greatest(-F.min("diff").cast("int"), F.lit(0))
    return [
        ((home >= thr) & (away >= thr)).alias(LABEL),
        home.alias("home_max_lead"),
        away.alias("away_max_lead"),
        F.count_if(lead_change_flag()).cast("int").alias("total_lead_changes"),
        F.stddev_pop("diff").alias("game_volatility_score"),
    ]


def label_games(diffs: DataFrame, threshold: int = 5, game: str = GAME, event: str = EVENT,
                clamp: bool = False) -> DataFrame:
    """One label row per game present in ``diffs`` (columns game, event, diff)."""
    return (
        with_lead_signs(diffs, game, event)
        .groupBy(F.col(game).alias("game_id"))
        .agg(*label_aggregates(threshold, clamp))
    )


def labels_from_plays(plays: DataFrame, threshold: int = 5) -> DataFrame:
    """Label every game that has plays, from the SCORE / VISITORSCORE columns."""
    return label_games(score_diffs(plays), threshold)


def label_listed_games(game_ids: DataFrame, plays: DataFrame, threshold: int = 5) -> DataFrame:
    """Label a list of games (column ``game_id``); games without plays get null
    labels and keep the threshold."""
    labels = labels_from_plays(plays, threshold)
    return (
        game_ids.select("game_id")
        .join(labels, "game_id", "left")
        .select("game_id", *LABEL_COLUMNS, F.lit(threshold).cast("int").alias("threshold"))
    )


def margin_diffs(plays: DataFrame, use_home_abbr: bool = False, cumulative: bool = True) -> DataFrame:
    """Score differences from margin text alone.

    ``cumulative`` follows the fallback labelling path: pseudo scores are the
    running sums of the positive and negative parts of each margin, so diff is
    a running total. Otherwise the margin itself is the diff. With
    ``use_home_abbr`` the plays carry a ``home_abbr`` column and margins led by
    the other team are negated.
    """
    extra = ["home_abbr"] if use_home_abbr else []
    events = dedupe_events(plays.select(GAME, EVENT, "SCOREMARGIN", "ingested_at", *extra))
    m = margin_value("SCOREMARGIN", F.col("home_abbr") if use_home_abbr else None)
    events = events.withColumn("margin", m)
    if not cumulative:
        return events.withColumn("diff", F.col("margin"))
    w = Window.partitionBy(GAME).orderBy(EVENT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("pseudo_home", F.sum(F.greatest("margin", F.lit(0))).over(w))
        .withColumn("pseudo_away", F.sum(F.greatest(-F.col("margin"), F.lit(0))).over(w))
        .withColumn("diff", F.col("pseudo_home") - F.col("pseudo_away"))
    )


def lead_change_counts(diffs: DataFrame) -> DataFrame:
    """Per game: lead changes, and ties broken (a non-first lead following a 0 diff)."""
    return (
        with_lead_signs(diffs)
        .groupBy(F.col(GAME).alias("game_id"))
        .agg(
            F.count_if(lead_change_flag()).cast("int").alias("total_lead_changes"),
            F.count_if(
                F.col("lead_sign").isNotNull() & F.col("prev_sign").isNotNull() & (F.col("prev_diff") == 0)
            ).cast("int").alias("ties_broken"),
        )
    )


def volatility(diffs: DataFrame) -> DataFrame:
    return diffs.groupBy(F.col(GAME).alias("game_id")).agg(
        F.stddev_pop("diff").alias("game_volatility_score"),
        F.avg("diff").alias("mean_diff"),
        F.count(F.lit(1)).alias("plays"),
    )


def label_statistics(labels: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts and means of a label table; the positive rate is over all rows."""
    by = by or []
    total = F.count(F.lit(1))
    positive = F.count_if(F.col(LABEL))
    aggs = [
        total.alias("total_games"),
        positive.alias("positive_games"),
        F.when(total > 0, positive / total).otherwise(F.lit(0.0)).alias("positive_rate"),
        F.avg("home_max_lead").alias("avg_home_max_lead"),
        F.avg("away_max_lead").alias("avg_away_max_lead"),
        F.avg("total_lead_changes").alias("avg_lead_changes"),
        F.avg("game_volatility_score").alias("avg_volatility"),
    ]
    return labels.groupBy(*by).agg(*aggs) if by else labels.agg(*aggs)


HISTOGRAM_MEASURES = ["home_max_lead", "away_max_lead", "total_lead_changes", "game_volatility_score"]


def label_histograms(labels: DataFrame, bins: int = 20, measures: list[str] | None = None) -> DataFrame:
    """Equal-width histograms of label measures, every bin present.

    The range is one small aggregate; a constant measure spans +/- 0.5 and the
    maximum falls into the last bin. Counting is a per-bin group-by, so only
    ``bins`` rows per measure leave the executors.
    """
    measures = measures or HISTOGRAM_MEASURES
    long = labels.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures
            ])
        ).alias("v")
    ).select("v.*").where(F.col("x").isNotNull())
    ranges = (
        long.groupBy("measure")
        .agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
        .withColumn("lo", F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")))
        .withColumn("hi", F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")))
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
        .select("measure", "lo", "hi", "w")
    )

    def edge(b: Column) -> Column:
        return F.col("lo") + b * F.col("w")

    # Division can land a value on an edge one bin off, so the bin is set right by the edges reported below.
    guess = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    settled = guess + F.when(F.col("x") >= edge(guess), 1).when(F.col("x") < edge(guess - 1), -1).otherwise(0)
    # One row per measure: a fixed-size table, safe to broadcast.
    counted = (
        long.join(F.broadcast(ranges), "measure")
        .withColumn("bin", F.least(settled, F.lit(bins)))
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        grid.join(counted, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
            F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        )
    )
