"""Season-level team summaries built from the cleaned league list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.ordering import running_sums
from courtside.operators.team_games import efficiency_columns, latest_team_games, team_games
from courtside.sources.tables import read_table


def team_season_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: games, wins, losses, point differential and the
    mean per-game possessions, pace, ratings and four factors.

    One aggregate over the team-game table, grouped by (team, season), with
    map-side partial aggregation.
    """
    tg = team_games(read_table(spark, root, "game_logs"))
    eff = efficiency_columns()
    return tg.withColumns(eff).groupBy("TEAM_ID", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("WL") == "W").alias("wins"),
        F.count_if(F.col("WL") == "L").alias("losses"),
        F.sum("PLUS_MINUS").alias("point_differential"),
        *[F.avg(k).alias(f"avg_{k}") for k in eff],
    )


def _games_of_type(spark: SparkSession, root: str, type_digit: str) -> DataFrame:
    """Clean team-games of one season type; corrections are resolved before the filter."""
    clean = latest_team_games(read_table(spark, root, "game_logs"), by_game=False)
    return clean.where(F.col("SEASON_ID").startswith(type_digit))


def season_standings(spark: SparkSession, root: str, type_digit: str = "2") -> DataFrame:
    """League table: each team's record, point differential and place in its season.

    The place goes by share of wins, then by point differential; teams equal in
    both share it. The ranking window holds one row per team.
    """
    table = _games_of_type(spark, root, type_digit).groupBy("season", "TEAM_ID").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("WL") == "W").alias("wins"),
        F.count_if(F.col("WL") == "L").alias("losses"),
        F.coalesce(F.sum("PLUS_MINUS"), F.lit(0.0)).alias("point_diff"),
    ).withColumn("win_pct", F.col("wins") / F.col("games"))
    best_first = Window.partitionBy("season").orderBy(F.desc("win_pct"), F.desc("point_diff"))
    return table.select("season", "TEAM_ID", "games", "wins", "losses", "win_pct", "point_diff",
                        F.rank().over(best_first).alias("league_rank"))


def _split_columns(name: str, there: Column) -> list[Column]:
    games, wins = F.count_if(there), F.count_if(there & (F.col("WL") == "W"))
    return [
        games.alias(f"{name}_games"), wins.alias(f"{name}_wins"),
        F.count_if(there & (F.col("WL") == "L")).alias(f"{name}_losses"),
        F.try_divide(wins, games).alias(f"{name}_win_pct"),
        F.avg(F.when(there, F.col("PLUS_MINUS"))).alias(f"{name}_margin"),
    ]


def home_away_splits(spark: SparkSession, root: str, type_digit: str = "2") -> DataFrame:
    """Each team's record and mean margin per season, at home and away."""
    away = F.coalesce(F.col("MATCHUP").contains("@"), F.lit(False))
    return _games_of_type(spark, root, type_digit).groupBy("season", "TEAM_ID").agg(
        *_split_columns("home", ~away), *_split_columns("away", away))


def team_game_log(spark: SparkSession, root: str, team_id: int | None = None, season: str | None = None) -> DataFrame:
    """A team's games of a season in order, with the record after each; by default all teams and seasons.

    Running counts are carried between ranges of games, so a team with very
    many of them does not pin one task.
    """
    logs = read_table(spark, root, "game_logs")
    if team_id is not None:
        logs = logs.where(F.col("TEAM_ID") == team_id)
    clean = latest_team_games(logs, by_game=False)
    if season is not None:
        clean = clean.where(F.col("season") == season)
    counted = running_sums(
        clean.select(
            "TEAM_ID", "season", "GAME_ID", "game_date", "MATCHUP", "WL", "PTS", "PLUS_MINUS", F.lit(1).alias("game"),
            *(F.when(F.col("WL") == r, 1).otherwise(0).alias(n) for r, n in (("W", "win"), ("L", "loss")))),
        ["TEAM_ID", "season"], ["game_date", "GAME_ID"], ["game", "win", "loss"])
    return counted.select(
        "TEAM_ID", "season", F.col("game_cum").cast("int").alias("game_number"), "GAME_ID", F.col("game_date").alias("GAME_DATE"),
        "MATCHUP", "WL", "PTS", "PLUS_MINUS", F.col("win_cum").alias("wins"), F.col("loss_cum").alias("losses"))
