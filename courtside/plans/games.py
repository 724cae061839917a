"""Game lists, schedule state, lookups, landing checks and the season calendar.

Jobs that take a run date (``as_of``) default to the latest regular-season
game date in the league list, the date a morning run would look back on.
That default is one scalar aggregate; everything else stays distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import calendar as C
from courtside.operators import games as G
from courtside.operators.labels import LABEL, labels_from_plays
from courtside.operators.lookups import clean_box_players, player_lookup as _player_lookup, team_lookup as _team_lookup
from courtside.sources.tables import read_table


def latest_regular_date(game_logs: DataFrame) -> dt.date | None:
    """Latest GAME_DATE among regular-season rows (SEASON_ID starting with '2')."""
    return (
        game_logs.where(F.substring("SEASON_ID", 1, 1) == "2")
        .agg(F.max(C.parse_date("GAME_DATE")).alias("d"))
        .first()["d"]
    )


def game_list(spark: SparkSession, root: str, season_year: int | None = None, type_digit: str = "2") -> DataFrame:
    """One row per game of a season and type, from the first listed row."""
    return G.game_list(read_table(spark, root, "game_logs"), season_year, type_digit)


def distinct_games(spark: SparkSession, root: str) -> DataFrame:
    return G.distinct_games(read_table(spark, root, "game_logs"))


def games_on_date(spark: SparkSession, root: str, as_of: dt.date | None = None, offset: int = 0) -> DataFrame:
    """Regular-season games of ``as_of``'s season dated ``as_of + offset``."""
    if offset not in (-1, 0, 1):
        raise ValueError("offset must be -1, 0 or 1")
    logs = read_table(spark, root, "game_logs")
    as_of = as_of or latest_regular_date(logs)
    return G.games_on_date(logs, as_of, offset)


def recent_games_union(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Yesterday's and today's games stacked with a ``day`` tag; a game in both appears twice."""
    logs = read_table(spark, root, "game_logs")
    as_of = as_of or latest_regular_date(logs)
    return G.recent_games(logs, as_of, include_today=True)


def game_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Season label, in-season flag, neighbouring days and formatted text per game date."""
    dates = read_table(spark, root, "game_logs").select("GAME_DATE").distinct()
    d = C.parse_date("GAME_DATE")
    return dates.select(
        "GAME_DATE",
        d.alias("parsed_date"),
        C.season_label(d).alias("season"),
        C.in_season(d).alias("in_season"),
        F.date_sub(d, 1).alias("prev_day"),
        F.date_add(d, 1).alias("next_day"),
        C.api_date(d).alias("api_date"),
        C.file_date(d).alias("file_date"),
    )


def season_label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse season labels built from each schedule season in four spellings."""
    years = read_table(spark, root, "schedule").select(F.col("SEASON").cast("int").alias("y")).distinct()
    y = F.col("y")

    def two(k: int):
        return F.lpad(((y + k) % 100).cast("string"), 2, "0")

    labels = years.select(
        F.explode(
            F.array(
                F.concat(y.cast("string"), F.lit("-"), two(1)),
                F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string")),
                y.cast("string"),
                F.concat(y.cast("string"), F.lit("-"), two(2)),
            )
        ).alias("label")
    ).distinct()
    parsed = C.parse_season_label("label")
    return labels.select(
        "label",
        parsed["start_year"].alias("start_year"),
        parsed["end_year"].alias("end_year"),
        parsed["is_valid"].alias("is_valid"),
    )


def sample_first_games(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every stored play of the ``n`` smallest game ids (a top-n sample by design)."""
    first = G.distinct_games(read_table(spark, root, "game_logs")).orderBy("GAME_ID").limit(n)
    plays = read_table(spark, root, "plays")
    # The sample holds at most n ids, so broadcasting it is bounded by n.
    return plays.join(F.broadcast(first), "GAME_ID", "left_semi").select(
        "GAME_ID", "EVENTNUM", "SCORE", "VISITORSCORE", "ingested_at"
    )


def schedule_current(spark: SparkSession, root: str) -> DataFrame:
    return G.schedule_current(read_table(spark, root, "schedule")).drop("GAME_STATUS_ID")


def boxscore_fetch_list(spark: SparkSession, root: str) -> DataFrame:
    return G.boxscore_fetch_list(read_table(spark, root, "game_logs"), read_table(spark, root, "fetch_attempts"))


def complete_games(spark: SparkSession, root: str) -> DataFrame:
    """Listed games whose plays and box score both arrived, with their label."""
    # Labels exist exactly for games with plays, so the inner join below is the
    # plays check and the plays table is scanned once.
    plays = read_table(spark, root, "plays")
    box = read_table(spark, root, "box_players").select("GAME_ID").distinct()
    games = G.distinct_games(read_table(spark, root, "game_logs")).join(box, "GAME_ID", "left_semi")
    labels = labels_from_plays(plays).withColumnRenamed("game_id", "GAME_ID")
    return games.join(labels, "GAME_ID").select("GAME_ID", LABEL, "home_max_lead", "away_max_lead")


def fetch_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return G.fetch_failure_report(read_table(spark, root, "fetch_attempts"))


def team_lookup(spark: SparkSession, root: str) -> DataFrame:
    abbrs = read_table(spark, root, "game_logs").select("TEAM_ABBREVIATION").distinct()
    return _team_lookup(abbrs, read_table(spark, root, "teams"))


def player_lookup(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "plays").select("PLAYER1_NAME").where(F.col("PLAYER1_NAME").isNotNull()).distinct()
    return _player_lookup(names, read_table(spark, root, "players"))


def late_landing_report(spark: SparkSession, root: str, min_days_late: int = 1) -> DataFrame:
    """Games whose play-by-play first landed more than a day after tip-off."""
    landed = read_table(spark, root, "plays").groupBy("GAME_ID").agg(F.min("ingested_at").alias("first_landed"))
    dates = read_table(spark, root, "game_logs").groupBy("GAME_ID").agg(
        F.min(C.parse_date("GAME_DATE")).alias("game_date")
    )
    # The landing day in UTC, independent of the session time zone.
    landed_date = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed") / 86400).cast("int"))
    return (
        landed.join(dates, "GAME_ID")
        .withColumn("days_late", F.datediff(landed_date, F.col("game_date")))
        .where(F.col("days_late") > min_days_late)
        .select("GAME_ID", "game_date", "first_landed", "days_late")
    )


def box_score_ingest(spark: SparkSession, root: str) -> DataFrame:
    return clean_box_players(read_table(spark, root, "box_players")).drop("TEAM_ABBREVIATION")


def season_summary(game_logs: DataFrame, plays: DataFrame, box: DataFrame, fetch_attempts: DataFrame,
                   seasons: list[int] | None = None, type_digit: str = "2") -> DataFrame:
    """Per season: games listed, games with plays, with box scores, and failed ids."""
    rows = game_logs.where(G.season_id_filter(None, type_digit))
    if seasons is not None:
        rows = rows.where(F.substring("SEASON_ID", 2, 4).cast("int").isin(list(seasons)))
    games = rows.groupBy("GAME_ID").agg(F.min(F.substring("SEASON_ID", 2, 4).cast("int")).alias("y"))
    has_plays = plays.select("GAME_ID").distinct().withColumn("_p", F.lit(1))
    has_box = box.select("GAME_ID").distinct().withColumn("_b", F.lit(1))
    failed = G.failed_play_fetches(fetch_attempts).withColumn("_f", F.lit(1))
    return (
        games.join(has_plays, "GAME_ID", "left")
        .join(has_box, "GAME_ID", "left")
        .join(failed, "GAME_ID", "left")
        .groupBy("y")
        .agg(
            F.count(F.lit(1)).alias("total_games"),
            F.count("_p").alias("successful_pbp"),
            F.count("_b").alias("successful_boxscores"),
            F.sort_array(F.collect_list(F.when(F.col("_f") == 1, F.col("GAME_ID")))).alias("failed_games"),
        )
        .select(
            C.season_label_of_year("y").alias("season"),
            "total_games", "successful_pbp", "successful_boxscores", "failed_games",
            F.current_timestamp().alias("collection_date"),
        )
    )


def season_collection(spark: SparkSession, root: str, seasons: list[int] | None = None,
                      type_digit: str = "2") -> DataFrame:
    """What arrived per season: listed games, plays, box scores and failed fetches."""
    return season_summary(
        read_table(spark, root, "game_logs"), read_table(spark, root, "plays"),
        read_table(spark, root, "box_players"), read_table(spark, root, "fetch_attempts"),
        seasons, type_digit,
    )
