"""Landing and storing tables: per-season landings, the label, play and form
tables, the reject table, and the current schedule.

Every write is a partition overwrite (by season or date) or a keyed upsert, so
rerunning a season or replaying a feed leaves the stored tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.calendar import parse_date, season_label, season_label_of_year
from courtside.operators import form as FM
from courtside.operators.games import schedule_current
from courtside.operators.lookups import clean_box_players
from courtside.operators.plays import ingest_plays, rejected_score_rows
from courtside.operators.team_games import KEY, team_games
from courtside.plans.features import pregame_feature_table, training_table
from courtside.plans.games import season_summary
from courtside.plans.labelling import labels_with_season
from courtside.session import scratch_path
from courtside.sources.sinks import export_csv, write_partitioned
from courtside.sources.tables import read_table
from courtside.streaming.game_stream import read_stored, upsert_by_key


def _game_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season label of each game, from its listed date."""
    logs = read_table(spark, root, "game_logs")
    return logs.groupBy("GAME_ID").agg(season_label(F.min(parse_date("GAME_DATE"))).alias("season"))


def store_labels(spark: SparkSession, root: str, out: str, threshold: int = 5) -> None:
    """Write the label table keyed by game, partitioned by season, and export it as CSV."""
    labels = labels_with_season(spark, root, threshold)
    write_partitioned(labels, f"{out}/labels", ["season"])
    export_csv(labels.drop("season"), f"{out}/labels_csv")


def store_plays(spark: SparkSession, root: str, out: str) -> None:
    """Write clean plays partitioned by the game's season, with a reject table
    of events whose score text did not read as an integer."""
    events = ingest_plays(read_table(spark, root, "plays")).join(_game_seasons(spark, root), "GAME_ID", "left")
    events = events.withColumn("season", F.coalesce("season", F.lit("unknown")))
    write_partitioned(events, f"{out}/plays", ["season"])
    write_partitioned(rejected_score_rows(events).join(events.select("GAME_ID", "event_seq", "season"),
                                                       ["GAME_ID", "event_seq"]), f"{out}/plays_rejected", ["season"])


def store_box_scores(spark: SparkSession, root: str, out: str) -> None:
    box = clean_box_players(read_table(spark, root, "box_players")).join(_game_seasons(spark, root), "GAME_ID", "left")
    write_partitioned(box.withColumn("season", F.coalesce("season", F.lit("unknown"))), f"{out}/box_scores", ["season"])


def store_team_games(spark: SparkSession, root: str, out: str) -> None:
    """Write the cleaned team-game table partitioned by season."""
    write_partitioned(team_games(read_table(spark, root, "game_logs")), f"{out}/team_games", ["season"])


def store_form(spark: SparkSession, root: str, out: str, new_game_logs: DataFrame | None = None) -> None:
    """Write the form table partitioned by season.

    With ``new_game_logs`` (an increment of the league list), only the
    team-seasons those rows touch are recomputed and upserted; everything else
    in the stored table stays as it is.
    """
    tg = team_games(read_table(spark, root, "game_logs"))
    if new_game_logs is None:
        write_partitioned(FM.team_form(tg), f"{out}/form", ["season"])
        return
    touched = new_game_logs.select("TEAM_ID", season_label(parse_date("GAME_DATE")).alias("season")).distinct()
    recomputed = FM.team_form(tg.join(touched, ["TEAM_ID", "season"], "left_semi"))
    upsert_by_key(spark, f"{out}/form", recomputed, KEY, "season", scratch_path(spark, "form-staging"))


def store_training_table(spark: SparkSession, root: str, out: str) -> None:
    """Write the training table partitioned by season."""
    write_partitioned(training_table(spark, root).withColumn("season", season_label("game_date")), f"{out}/training_table", ["season"])


def store_pregame_features(spark: SparkSession, root: str, out: str) -> None:
    """Write the fixtures' pre-game features partitioned by season."""
    write_partitioned(pregame_feature_table(spark, root).withColumn("season", season_label("game_date")), f"{out}/pregame_features", ["season"])


def land_seasons(spark: SparkSession, root: str, out: str, seasons: list[int] | None = None,
                 type_digit: str = "2") -> DataFrame:
    """Land game lists, plays and box scores of the given seasons partitioned by
    season, and write the per-season summary as JSON. Rerunning a season
    replaces only that season's partitions."""
    logs = read_table(spark, root, "game_logs")
    y = F.substring("SEASON_ID", 2, 4).cast("int")
    rows = logs.where(F.substring("SEASON_ID", 1, 1) == type_digit)
    if seasons is not None:
        rows = rows.where(y.isin(list(seasons)))
    rows = rows.withColumn("season", season_label_of_year(y))
    games = rows.select("GAME_ID", "season").distinct()
    write_partitioned(rows, f"{out}/games", ["season"])
    write_partitioned(read_table(spark, root, "plays").join(games, "GAME_ID"), f"{out}/plays", ["season"])
    write_partitioned(read_table(spark, root, "box_players").join(games, "GAME_ID"), f"{out}/box_scores", ["season"])
    summary = season_summary(logs, read_table(spark, root, "plays"), read_table(spark, root, "box_players"),
                             read_table(spark, root, "fetch_attempts"), seasons, type_digit)
    write_partitioned(summary, f"{out}/summary", ["season"], fmt="json")
    return summary


def upsert_schedule(spark: SparkSession, feed: DataFrame, store: str) -> None:
    """Merge schedule feed rows into the current-schedule table keyed by game.

    The store keeps every distinct feed row per game (bucketed by game), and
    the current state is the reduction of those rows, so replaying any part
    of the feed, in any order, changes nothing.
    """
    rows = feed.dropDuplicates().withColumn("bucket", F.pmod(F.xxhash64("GAME_ID"), F.lit(64)).cast("int"))
    existing = read_stored(spark, store)
    merged = rows
    if existing is not None:
        touched = rows.select("bucket").distinct()
        merged = existing.join(touched, "bucket", "left_semi").unionByName(rows).dropDuplicates()
    staging = scratch_path(spark, "schedule-staging")
    write_partitioned(merged, staging, ["bucket"])
    write_partitioned(spark.read.parquet(staging), store, ["bucket"])


def current_schedule(spark: SparkSession, store: str) -> DataFrame:
    return schedule_current(spark.read.parquet(store).drop("bucket")).drop("GAME_STATUS_ID")
