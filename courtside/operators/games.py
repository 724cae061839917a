"""Game lists and schedule state from the league feeds.

The league list arrives as two rows per game (one per team), with repeats and
later corrections; the schedule feed republishes a game on every change. These
operators reduce both to one row per game with explicit, deterministic
tie-breaks, so a replayed or reordered feed gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.calendar import parse_date, season_start_year


def distinct_games(game_logs: DataFrame) -> DataFrame:
    """Distinct game ids, compared as exact text."""
    return game_logs.select("GAME_ID").distinct()


def first_listed_row(game_logs: DataFrame, cols: list[str]) -> DataFrame:
    """One row per game: the earliest fetched row, ties by TEAM_ID.

    A ``min`` over a struct led by the tie-break keys is a partial aggregate,
    so only one row per game per map task crosses the shuffle.
    """
    keyed = F.struct(F.col("fetched_at"), F.col("TEAM_ID"), *[F.col(c) for c in cols if c not in ("TEAM_ID",)])
    return game_logs.groupBy("GAME_ID").agg(F.min(keyed).alias("r")).select("GAME_ID", "r.*").drop("fetched_at")


def season_id_filter(season_year: int | None, type_digit: str | None) -> Column:
    sid = F.col("SEASON_ID")
    cond = F.lit(True)
    if type_digit is not None:
        cond = cond & (F.substring(sid, 1, 1) == F.lit(str(type_digit)))
    if season_year is not None:
        cond = cond & (F.substring(sid, 2, 4) == F.lit(str(season_year)))
    return cond


def game_list(game_logs: DataFrame, season_year: int | None = None, type_digit: str = "2") -> DataFrame:
    rows = game_logs.where(season_id_filter(season_year, type_digit))
    return first_listed_row(rows, ["GAME_DATE", "SEASON_ID", "MATCHUP"]).select(
        "GAME_ID", parse_date("GAME_DATE").alias("GAME_DATE"), "SEASON_ID", "TEAM_ID", "MATCHUP"
    )


def games_on_date(game_logs: DataFrame, as_of: dt.date, offset: int = 0, type_digit: str = "2") -> DataFrame:
    """Games of the season holding ``as_of`` dated ``as_of + offset`` days."""
    day = as_of + dt.timedelta(days=offset)
    season_id = F.concat(F.lit(type_digit), season_start_year(F.lit(as_of)).cast("string"))
    return (
        game_logs.where((F.col("SEASON_ID") == season_id) & (parse_date("GAME_DATE") == F.lit(day)))
        .select("GAME_ID", parse_date("GAME_DATE").alias("GAME_DATE"))
        .distinct()
    )


def recent_games(game_logs: DataFrame, as_of: dt.date, include_today: bool = True) -> DataFrame:
    """Yesterday's and (optionally) today's games stacked, duplicates kept."""
    out = games_on_date(game_logs, as_of, -1).withColumn("day", F.lit("yesterday"))
    if include_today:
        out = out.unionByName(games_on_date(game_logs, as_of, 0).withColumn("day", F.lit("today")))
    return out


STATUS_NAMES = {1: "scheduled", 2: "postponed", 3: "final"}


def schedule_current(schedule: DataFrame) -> DataFrame:
    """One current row per game: its latest update; ``versions`` counts updates.

    The pick is a max over (updated_at, row content), so applying any subset
    of the feed in any order and then this reduction gives the same state.
    """
    latest = F.max(
        F.struct(
            "updated_at", "GAME_DATE_EST", "GAME_STATUS_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID",
            "SEASON", "GAME_SEQUENCE", "GAME_STATUS_TEXT",
        )
    )
    status = F.col("r.GAME_STATUS_ID")
    return schedule.groupBy("GAME_ID").agg(latest.alias("r"), F.count(F.lit(1)).alias("versions")).select(
        "GAME_ID",
        parse_date("r.GAME_DATE_EST").alias("game_date"),
        F.when(status == 3, "final").when(status == 2, "postponed").when(status == 1, "scheduled").alias("status"),
        F.col("r.HOME_TEAM_ID").alias("HOME_TEAM_ID"),
        F.col("r.VISITOR_TEAM_ID").alias("VISITOR_TEAM_ID"),
        F.col("r.SEASON").alias("SEASON"),
        F.col("r.updated_at").alias("updated_at"),
        F.col("versions").cast("long").alias("versions"),
        F.col("r.GAME_STATUS_ID").alias("GAME_STATUS_ID"),
    )


def failed_play_fetches(fetch_attempts: DataFrame, resource: str = "play_by_play") -> DataFrame:
    """Games that have fetch rows for ``resource`` and none with status 'ok'."""
    return (
        fetch_attempts.where(F.col("resource") == resource)
        .groupBy("GAME_ID")
        .agg(F.count_if(F.col("status") == "ok").alias("ok"))
        .where("ok = 0")
        .select("GAME_ID")
    )


def boxscore_fetch_list(game_logs: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Listed games whose play-by-play fetch did not fail (games never tried are kept)."""
    return distinct_games(game_logs).join(failed_play_fetches(fetch_attempts), "GAME_ID", "left_anti")


def games_with_details(games: DataFrame, plays: DataFrame, box_players: DataFrame, key: str = "GAME_ID") -> DataFrame:
    """Keep games that have at least one play and one box-score row (two semi-joins)."""
    has_plays = plays.select(F.col("GAME_ID").alias(key)).distinct()
    has_box = box_players.select(F.col("GAME_ID").alias(key)).distinct()
    return games.join(has_plays, key, "left_semi").join(has_box, key, "left_semi")


def fetch_failure_report(fetch_attempts: DataFrame) -> DataFrame:
    """Per season and resource: games tried and failed, attempts, retries and error kinds.

    Two aggregation levels: per game first (bounded rows per game), then per
    season and resource, each with map-side partial aggregation.
    """
    per_game = fetch_attempts.groupBy("SEASON_ID", "resource", "GAME_ID").agg(
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.sum(F.when(F.col("status") == "ok", F.col("elapsed_ms"))).alias("ok_ms"),
    )
    return per_game.groupBy("SEASON_ID", "resource").agg(
        F.count(F.lit(1)).alias("games_tried"),
        F.count_if(F.col("ok") == 0).alias("games_failed"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("retries").cast("long").alias("retries"),
        F.sum("timeouts").cast("long").alias("timeouts"),
        F.sum("errors").cast("long").alias("errors"),
        F.sum("rate_limited").cast("long").alias("rate_limited"),
        F.try_divide(F.sum("ok_ms"), F.sum("ok")).alias("mean_ok_ms"),
    )
