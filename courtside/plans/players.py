"""Player form from box scores, and what a team misses when players are injured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.calendar import parse_date
from courtside.operators.lookups import minutes_played
from courtside.sources.tables import read_table

GAMES = 10


def player_form(box: DataFrame, game_logs: DataFrame, n: int = GAMES) -> DataFrame:
    """Means over each player's last ``n`` games played, as of every game, missed ones included.

    Games are numbered by how many the player has played so far; a frame over
    that number spans the last ``n`` played games, whatever was missed between
    them. A player's window holds one career of games.
    """
    rows = box.groupBy("PLAYER_ID", "GAME_ID").agg(
        F.max(F.struct("TEAM_ID", "COMMENT", "MIN", "PTS", "PLUS_MINUS")).alias("r")).select("PLAYER_ID", "GAME_ID", "r.*")
    dates = game_logs.groupBy("GAME_ID").agg(F.max(parse_date("GAME_DATE")).alias("game_date"))
    career = Window.partitionBy("PLAYER_ID").orderBy("game_date", "GAME_ID")
    played = F.col("MIN").isNotNull()
    numbered = rows.join(dates, "GAME_ID", "left").withColumn("played", played).withColumn(
        "nth", F.count_if("played").over(career.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = Window.partitionBy("PLAYER_ID").orderBy("nth").rangeBetween(-(n - 1), Window.currentRow)
    means = {"minutes": minutes_played("MIN"), "pts": F.col("PTS"), "plus_minus": F.col("PLUS_MINUS")}
    return numbered.withColumns(
        {f"games_l{n}": F.count_if("played").over(last)}
        | {f"{k}_l{n}": F.avg(F.when(F.col("played"), v)).over(last) for k, v in means.items()})


def player_minutes_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's mean minutes, points and plus-minus over the last ten games played, as of every game."""
    form = player_form(read_table(spark, root, "box_players"), read_table(spark, root, "game_logs"))
    return form.select("PLAYER_ID", "GAME_ID", "game_date", "played", "games_l10", "minutes_l10", "pts_l10", "plus_minus_l10")


def injury_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per team and game: injured players, and the minutes and points they usually bring."""
    form = player_form(read_table(spark, root, "box_players"), read_table(spark, root, "game_logs"))
    injured = ~F.col("played") & F.coalesce(F.lower("COMMENT").contains("injury"), F.lit(False))
    return form.groupBy("GAME_ID", "TEAM_ID").agg(
        F.count_if(injured).alias("missing_players"),
        *(F.coalesce(F.sum(F.when(injured, F.col(c))), F.lit(0.0)).alias(name)
          for c, name in (("minutes_l10", "missing_minutes"), ("pts_l10", "missing_points"))))
