"""Play-by-play cleanup and running scores.

All per-game work shares one exchange on the game id: repeated landings are
dropped with a window ordered by (event, landing time) and the running scores
reuse that same partitioning and sort, so the plays table is shuffled once.
A game's plays are bounded (hundreds of rows), so per-game windows never build
an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.scores import score_int, score_text_bad

GAME = "GAME_ID"
EVENT = "EVENTNUM"


def game_window(game: str = GAME, event: str = EVENT) -> Window:
    return Window.partitionBy(game).orderBy(event)


def running(game: str = GAME, event: str = EVENT) -> Window:
    return game_window(game, event).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def dedupe_events(plays: DataFrame, tie_break: tuple[str, ...] = ("SCORE", "VISITORSCORE", "SCOREMARGIN")) -> DataFrame:
    """One row per (GAME_ID, EVENTNUM): the earliest landing.

    Repeated landings carry the same content with a later ``ingested_at``;
    rows landing together fall back to ``tie_break`` columns (nulls first) so
    the choice is deterministic.
    """
    order = [F.col(EVENT), F.col("ingested_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in tie_break if c in plays.columns
    ]
    w = Window.partitionBy(GAME).orderBy(*order)
    prev_event = F.lag(EVENT).over(w)
    return (
        plays.withColumn("_first", prev_event.isNull() | (prev_event != F.col(EVENT)))
        .where("_first")
        .drop("_first")
    )


def with_scores(plays: DataFrame) -> DataFrame:
    """Add ``home_score``, ``away_score`` (filled forward, 0 before any) and ``diff``."""
    w = running()
    home = F.coalesce(F.last(score_int("SCORE"), ignorenulls=True).over(w), F.lit(0))
    away = F.coalesce(F.last(score_int("VISITORSCORE"), ignorenulls=True).over(w), F.lit(0))
    return (
        plays.withColumn("home_score", home)
        .withColumn("away_score", away)
        .withColumn("diff", F.col("home_score") - F.col("away_score"))
    )


def score_diffs(plays: DataFrame) -> DataFrame:
    """Deduplicated plays with filled scores and the home-minus-away ``diff``."""
    cols = [GAME, EVENT, "SCORE", "VISITORSCORE", "ingested_at"]
    return with_scores(dedupe_events(plays.select(*cols)))


def ingest_plays(plays: DataFrame) -> DataFrame:
    """Landed plays as clean events: one row per game event, earliest landing,
    ``event_seq`` as the event order, integer scores and a bad-text flag."""
    first = ("SCORE", "VISITORSCORE", "SCOREMARGIN")
    rest = tuple(c for c in plays.columns if c not in (GAME, EVENT, "ingested_at", *first))
    return (
        dedupe_events(plays, tie_break=first + rest)
        .withColumn("event_seq", F.col(EVENT))
        .withColumn("home_score", score_int("SCORE"))
        .withColumn("away_score", score_int("VISITORSCORE"))
        .withColumn(
            "score_text_bad",
            F.coalesce(score_text_bad("SCORE") | score_text_bad("VISITORSCORE"), F.lit(False)),
        )
    )


def rejected_score_rows(events: DataFrame) -> DataFrame:
    """Events whose score text did not read as an integer, for a reject table."""
    return events.where("score_text_bad").select(
        GAME, "event_seq", "SCORE", "VISITORSCORE", "ingested_at"
    )


def game_flow(plays: DataFrame, threshold: int = 5) -> DataFrame:
    """Per game: each side's longest unanswered run, who first led by
    ``threshold``, and the play by which both sides had.

    A run is the side's points since the other side last scored, read off
    running totals, so every step shares the plays' one exchange and sort.
    """
    cols = [GAME, EVENT, "PERIOD", "PCTIMESTRING", "SCORE", "VISITORSCORE", "ingested_at"]
    scored = with_scores(dedupe_events(plays.select(*cols), ("SCORE", "VISITORSCORE", "PERIOD", "PCTIMESTRING")))
    sides = ("home", "away")
    gains = scored.withColumns({
        f"{s}_pts": F.greatest(F.col(f"{s}_score") - F.lag(f"{s}_score", 1, 0).over(game_window()), F.lit(0)) for s in sides})
    totals = gains.withColumns({f"{s}_total": F.sum(f"{s}_pts").over(running()) for s in sides})
    runs = totals.withColumns({
        f"{s}_run": F.col(f"{s}_total") - F.coalesce(F.max(F.when(F.col(f"{other}_pts") > 0, F.col(f"{s}_total"))).over(running()), F.lit(0))
        for s, other in (sides, sides[::-1])})
    play = F.struct(EVENT, "PERIOD", "PCTIMESTRING")
    per_game = runs.groupBy(GAME).agg(
        F.max("home_run").cast("int").alias("home_run"), F.max("away_run").cast("int").alias("away_run"),
        F.min(F.when(F.col("diff") >= threshold, play)).alias("home"), F.min(F.when(F.col("diff") <= -threshold, play)).alias("away"))
    home, away = F.col("home"), F.col("away")
    both = F.when(home.isNotNull() & away.isNotNull(), F.greatest(home, away))
    first = F.when(home.isNotNull() & (away.isNull() | (home < away)), "home").when(away.isNotNull(), "away")
    return per_game.withColumn("both", both).select(
        GAME, "home_run", "away_run", first.alias("first_big_lead"), F.col(f"both.{EVENT}").alias("both_eventnum"),
        F.col("both.PERIOD").alias("both_period"), F.col("both.PCTIMESTRING").alias("both_clock"))
