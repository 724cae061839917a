"""Labelling jobs: which games saw both sides lead by five, and how the lead moved.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.calendar import parse_date, season_label
from courtside.operators import labels as L
from courtside.operators.games import distinct_games as _distinct_games
from courtside.operators import plays as plays_ops
from courtside.operators.live import live_chances
from courtside.operators.plays import ingest_plays, score_diffs
from courtside.sources.tables import read_table


def game_labels(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Label every listed game; games without plays keep nulls and the threshold."""
    games = _distinct_games(read_table(spark, root, "game_logs")).select(F.col("GAME_ID").alias("game_id"))
    return L.label_listed_games(games, read_table(spark, root, "plays"), threshold)


def score_fill(spark: SparkSession, root: str) -> DataFrame:
    """Running home and away scores on every play, gaps filled forward."""
    return score_diffs(read_table(spark, root, "plays")).select(
        "GAME_ID", "EVENTNUM", "home_score", "away_score", "diff"
    )


def margin_parse(spark: SparkSession, root: str, home_abbr_mode: bool = False) -> DataFrame:
    """Margin text to a number per play; optionally signed by the game's home team."""
    plays = read_table(spark, root, "plays")
    if home_abbr_mode:
        home = (
            read_table(spark, root, "game_logs")
            .where(~F.col("MATCHUP").contains("@"))
            .groupBy("GAME_ID")
            .agg(F.min("TEAM_ABBREVIATION").alias("home_abbr"))
        )
        plays = plays.join(home, "GAME_ID", "left")
    return L.margin_diffs(plays, use_home_abbr=home_abbr_mode, cumulative=False).select(
        "GAME_ID", "EVENTNUM", F.col("margin").cast("int").alias("margin")
    )


def margin_labels(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Labels from margin text alone (the path for feeds without score columns)."""
    diffs = L.margin_diffs(read_table(spark, root, "plays"))
    return L.label_games(diffs, threshold)


def lead_changes(spark: SparkSession, root: str) -> DataFrame:
    return L.lead_change_counts(score_diffs(read_table(spark, root, "plays")))


def game_volatility(spark: SparkSession, root: str) -> DataFrame:
    return L.volatility(score_diffs(read_table(spark, root, "plays")))


def label_statistics(spark: SparkSession, root: str) -> DataFrame:
    return L.label_statistics(game_labels(spark, root))


def label_statistics_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Label summary per SEASON_ID, to compare how often both sides lead by 5."""
    logs = read_table(spark, root, "game_logs")
    seasons = logs.groupBy(F.col("GAME_ID").alias("game_id")).agg(F.min("SEASON_ID").alias("SEASON_ID"))
    labels = L.label_listed_games(seasons.select("game_id"), read_table(spark, root, "plays"))
    return L.label_statistics(labels.join(seasons, "game_id"), by=["SEASON_ID"])


def label_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return L.label_histograms(L.labels_from_plays(read_table(spark, root, "plays")), bins)


def plays_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed plays as one clean row per game event, earliest landing kept."""
    return ingest_plays(read_table(spark, root, "plays")).select(
        "GAME_ID", "event_seq", "EVENTMSGTYPE", "PERIOD", "PCTIMESTRING", "SCORE",
        "VISITORSCORE", "SCOREMARGIN", "PLAYER1_ID", "PLAYER1_TEAM_ID", "home_score",
        "away_score", "score_text_bad", "ingested_at",
    )


def labels_with_season(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Game labels with the game's date and season label, ready to store by season."""
    logs = read_table(spark, root, "game_logs")
    dates = logs.groupBy(F.col("GAME_ID").alias("game_id")).agg(F.min(parse_date("GAME_DATE")).alias("game_date"))
    return game_labels(spark, root, threshold).join(dates, "game_id", "left").withColumn(
        "season", season_label("game_date")
    )


def game_flow(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """How each game swung: longest unanswered runs, the first big lead, and when both sides had led big."""
    return plays_ops.game_flow(read_table(spark, root, "plays"), threshold)


def live_label_chance(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Minute by minute, the chance that both sides will have led by ``threshold``, from earlier games in the same state."""
    dates = read_table(spark, root, "game_logs").groupBy("GAME_ID").agg(F.max(parse_date("GAME_DATE")).alias("game_date"))
    return live_chances(read_table(spark, root, "plays"), dates, threshold)
