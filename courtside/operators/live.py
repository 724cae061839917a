"""Games in progress: their state minute by minute, and how earlier games in the same state ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.labels import LABEL
from courtside.operators.plays import EVENT, GAME, dedupe_events, with_scores
from courtside.session import cut_lineage

STATE = ["minute", "diff", "home_led", "away_led"]


def minute_states(plays: DataFrame, threshold: int = 5, minutes: int = 48) -> DataFrame:
    """Every game's state at the end of each minute of regular time, with its final label.

    ``diff`` is that of the last play so far, 0 before any; ``home_led`` and
    ``away_led`` say whether the side has led by ``threshold``. Overtime and plays
    without a readable clock count for the label alone. A game is first reduced to a row
    per minute with plays, so its states are read off a short array.
    """
    columns = [GAME, EVENT, "PERIOD", "PCTIMESTRING", "SCORE", "VISITORSCORE", "ingested_at"]
    scored = with_scores(dedupe_events(plays.select(*columns), ("SCORE", "VISITORSCORE", "PERIOD", "PCTIMESTRING")))
    clock = F.split("PCTIMESTRING", ":")
    left = F.try_element_at(clock, F.lit(1)).try_cast("int") * 60 + F.try_element_at(clock, F.lit(2)).try_cast("int")
    minute = F.ceil((F.col("PERIOD") * 720 - left) / 60).cast("int")
    played = scored.groupBy(GAME, minute.alias("minute")).agg(
        F.max(F.struct(EVENT, "diff")).alias("last"), F.max("diff").alias("most"), F.min("diff").alias("least"))
    games = played.groupBy(GAME).agg(
        ((F.max("most") >= threshold) & (F.abs(F.min("least")) >= threshold)).alias(LABEL),
        F.collect_list(F.struct("minute", "last", "most", "least")).alias("played"))
    timed = games.select(GAME, LABEL, "played", F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("minute")).withColumn(
        "so_far", F.filter("played", lambda p: p["minute"] <= F.col("minute")))
    last = F.array_max(F.transform("so_far", lambda p: p["last"]))
    return timed.select(
        GAME, LABEL, "minute", F.coalesce(last["diff"], F.lit(0)).alias("diff"),
        F.exists("so_far", lambda p: p["most"] >= threshold).alias("home_led"),
        F.exists("so_far", lambda p: p["least"] <= -threshold).alias("away_led"))


def live_chances(plays: DataFrame, game_dates: DataFrame, threshold: int = 5) -> DataFrame:
    """The share of earlier games in the same state at the same minute that ended with a true label.

    ``game_dates`` has one (GAME_ID, game_date) per game; games of the same day
    never count. States are counted per date before they are summed over earlier
    dates, so no task holds the games of a common state.
    """
    states = cut_lineage(minute_states(plays, threshold).join(game_dates, GAME))
    daily = states.groupBy(*STATE, "game_date").agg(F.count(F.lit(1)).alias("games"), F.count_if(LABEL).alias("positive"))
    before = Window.partitionBy(*STATE).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    past = daily.select(
        *STATE, "game_date", F.sum("games").over(before).alias("past_games"), F.sum("positive").over(before).alias("positive"))
    return states.join(past, [*STATE, "game_date"], "left").select(
        GAME, *STATE, F.coalesce("past_games", F.lit(0)).cast("long").alias("past_games"), (F.col("positive") / F.col("past_games")).alias("chance"))
