"""Finished games checked across the feeds that report their points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.plays import score_diffs
from courtside.operators.team_games import latest_team_games
from courtside.session import cut_lineage, scratch_path
from courtside.sources.tables import read_table

FINAL = 3


def side_points(schedule: DataFrame, game_logs: DataFrame, plays: DataFrame, box: DataFrame) -> DataFrame:
    """One row per finished game and side with its points by each feed, and whether those present agree."""
    games = schedule.groupBy("GAME_ID").agg(
        F.max(F.struct("updated_at", "GAME_STATUS_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID")).alias("r")
    ).where(F.col("r.GAME_STATUS_ID") == FINAL)
    sides = games.select("GAME_ID", F.inline(F.array(
        F.struct(F.col("r.HOME_TEAM_ID").alias("TEAM_ID"), F.lit(1).alias("is_home")),
        F.struct(F.col("r.VISITOR_TEAM_ID").alias("TEAM_ID"), F.lit(0).alias("is_home")))))
    listed = latest_team_games(game_logs, by_game=False).select("GAME_ID", "TEAM_ID", F.col("PTS").alias("list_pts"))
    final = score_diffs(plays).groupBy("GAME_ID").agg(F.max(F.struct("EVENTNUM", "home_score", "away_score")).alias("end"))
    players = box.groupBy("GAME_ID", "PLAYER_ID").agg(F.max(F.struct("TEAM_ID", "PTS")).alias("r"))
    box_sums = players.groupBy("GAME_ID", F.col("r.TEAM_ID").alias("TEAM_ID")).agg(F.sum("r.PTS").alias("box_pts"))
    points = ["list_pts", "plays_pts", "box_pts"]
    sources = sum((F.col(c).isNotNull().cast("int") for c in points), F.lit(0))
    return (
        sides.join(final, "GAME_ID", "left").join(listed, ["GAME_ID", "TEAM_ID"], "left").join(box_sums, ["GAME_ID", "TEAM_ID"], "left")
        .withColumn("plays_pts", F.when(F.col("is_home") == 1, F.col("end.home_score")).otherwise(F.col("end.away_score")).cast("double"))
        .select("GAME_ID", "TEAM_ID", "is_home", *points, sources.alias("sources"),
                F.when(sources >= 2, F.greatest(*points) == F.least(*points)).alias("agrees"))
    )


def source_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Points of every finished game by feed; rows that disagree are also written to ``out_dir``
    (by default a new folder under the shared checkpoint folder)."""
    checked = cut_lineage(side_points(*(read_table(spark, root, t) for t in ("schedule", "game_logs", "plays", "box_players"))))
    checked.where(~F.col("agrees")).write.parquet(out_dir or scratch_path(spark, "disagreeing-points"))
    return checked
