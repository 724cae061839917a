"""The daily job, its incremental label store, and the streaming label jobs.

The daily job lists yesterday's regular-season games (optionally today's),
keeps those whose plays and box score both arrived, labels them and stores
plays, box scores and labels keyed by game and partitioned by game date. A
rerun for the same date rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.calendar import parse_date, season_start_year
from courtside.operators.games import games_with_details
from courtside.operators.labels import LABEL, LABEL_COLUMNS, labels_from_plays, label_games
from courtside.operators.lookups import clean_box_players
from courtside.operators.plays import score_diffs
from courtside.plans.games import latest_regular_date
from courtside.session import scratch_path
from courtside.sources.tables import read_table
from courtside.streaming.game_stream import GameResultStream, read_plays_stream, upsert_by_key

PLAYS_FILE = "play[s].parquet"
"""A pattern, since a stream takes a plain path for a folder and this may be a single file too."""
FILES_PER_BATCH = 64
"""Landed files that one micro-batch takes, so a backlog arrives in several."""


def listed_for_run_dates(game_logs: DataFrame, run_dates: DataFrame, include_today: bool = False) -> DataFrame:
    """Games listed by the daily run of each date in ``run_dates`` (column ``as_of``):
    regular-season games of that date's season dated the day before (and the
    same day with ``include_today``). One row per (as_of, game).

    A game that was listed under several dates counts under the one fetched last."""
    listed = F.max(F.struct("fetched_at", parse_date("GAME_DATE").alias("game_date"), "SEASON_ID")).alias("g")
    games = game_logs.groupBy("GAME_ID").agg(listed).select("GAME_ID", "g.SEASON_ID", "g.game_date")
    offsets = [1, 0] if include_today else [1]
    runs = run_dates.select("as_of", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("_k"))
    runs = runs.withColumn("game_date", F.date_sub("as_of", F.col("_k"))).withColumn(
        "SEASON_ID", F.concat(F.lit("2"), season_start_year("as_of").cast("string"))
    )
    return games.join(runs, ["game_date", "SEASON_ID"]).select("as_of", "GAME_ID", "game_date").distinct()


def _run_dates(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "as_of date")


def increment(spark: SparkSession, root: str, run_dates: DataFrame, include_today: bool = False) -> DataFrame:
    """Labels of the listed games of the given run dates that have plays and a box score."""
    logs = read_table(spark, root, "game_logs")
    plays = read_table(spark, root, "plays")
    box = read_table(spark, root, "box_players")
    listed = listed_for_run_dates(logs, run_dates, include_today).select("GAME_ID", "game_date").distinct().cache()
    # Only the listed games' plays and box scores go on; Spark broadcasts the list while it is small.
    plays, box = (t.join(listed, "GAME_ID", "left_semi") for t in (plays, box))
    # Games with a box score; the inner join with the labels (which exist only
    # for games with plays) completes the "both arrived" check in one plays scan.
    ready = listed.join(box.select("GAME_ID").distinct(), "GAME_ID", "left_semi")
    labels = labels_from_plays(plays)
    return ready.select(F.col("GAME_ID").alias("game_id"), "game_date").join(labels, "game_id").select(
        "game_id", "game_date", *LABEL_COLUMNS, F.lit(5).alias("threshold")
    )


def next_morning(spark: SparkSession, root: str) -> dt.date:
    """The default run date: the morning after the latest regular-season game date."""
    return latest_regular_date(read_table(spark, root, "game_logs")) + dt.timedelta(days=1)


def daily_update(spark: SparkSession, root: str, as_of: dt.date | None = None, include_today: bool = False) -> DataFrame:
    """The day's labelled games (without writing anything)."""
    as_of = as_of or next_morning(spark, root)
    return increment(spark, root, _run_dates(spark, [as_of]), include_today)


def run_daily_update(spark: SparkSession, root: str, store: str, as_of: dt.date, include_today: bool = False,
                     save: bool = True) -> DataFrame:
    """Run the daily job and, when ``save``, upsert the day's plays, box scores
    and labels by game into ``store`` (partitioned by game date). Returns the
    run summary (listed and saved counts)."""
    labels = increment(spark, root, _run_dates(spark, [as_of]), include_today)
    if save:
        staging = scratch_path(spark, "daily-staging")
        games = labels.select(F.col("game_id").alias("GAME_ID"), "game_date")
        plays = read_table(spark, root, "plays").join(games, "GAME_ID")
        box = clean_box_players(read_table(spark, root, "box_players")).join(games, "GAME_ID")
        upsert_by_key(spark, f"{store}/labels", labels, "game_id", "game_date", f"{staging}/labels")
        upsert_by_key(spark, f"{store}/plays", plays.withColumn("_k", F.concat_ws("#", "GAME_ID", "EVENTNUM", F.col("ingested_at").cast("string"))),
                      "_k", "game_date", f"{staging}/plays")
        upsert_by_key(spark, f"{store}/box_scores", box.withColumn("_k", F.concat_ws("#", "GAME_ID", "PLAYER_ID")),
                      "_k", "game_date", f"{staging}/box")
    return daily_summary_for(spark, root, as_of, include_today)


def daily_summary_for(spark: SparkSession, root: str, as_of: dt.date, include_today: bool = False) -> DataFrame:
    """Listed counts for yesterday and today, games updated, and games saved."""
    logs = read_table(spark, root, "game_logs")
    listed = listed_for_run_dates(logs, _run_dates(spark, [as_of]), include_today=True).withColumn(
        "today", F.col("game_date") == F.col("as_of")
    )
    ready = games_with_details(listed.select("GAME_ID").distinct(), read_table(spark, root, "plays"),
                               read_table(spark, root, "box_players")).withColumn("_ready", F.lit(True))
    rows = listed.join(ready, "GAME_ID", "left")
    counted = ~F.col("today") | F.lit(include_today)
    agg = rows.agg(
        F.count_distinct(F.when(~F.col("today"), F.col("GAME_ID"))).alias("yesterday_games"),
        F.count_distinct(F.when(F.col("today"), F.col("GAME_ID"))).alias("today_games"),
        F.count_distinct(F.when(counted & F.coalesce(F.col("_ready"), F.lit(False)), F.col("GAME_ID"))).alias("games_saved"),
    )
    updated = F.col("yesterday_games") + (F.col("today_games") if include_today else F.lit(0))
    return agg.select(
        F.lit(as_of).alias("run_date"), updated.cast("long").alias("games_updated"),
        F.col("games_saved").cast("long").alias("games_saved"),
        F.col("yesterday_games").cast("long").alias("yesterday_games"),
        F.col("today_games").cast("long").alias("today_games"),
    )


def daily_summary(spark: SparkSession, root: str, as_of: dt.date | None = None, include_today: bool = False) -> DataFrame:
    as_of = as_of or next_morning(spark, root)
    return daily_summary_for(spark, root, as_of, include_today)


def all_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every date from the first game date to the day after the last, as a Spark range."""
    logs = read_table(spark, root, "game_logs")
    bounds = logs.agg(F.min(parse_date("GAME_DATE")).alias("lo"), F.max(parse_date("GAME_DATE")).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("as_of"))


def apply_increments(spark: SparkSession, root: str, store: str, run_dates: DataFrame) -> None:
    """Upsert the daily increments of ``run_dates`` into the label store."""
    labels = increment(spark, root, run_dates).drop("threshold")
    upsert_by_key(spark, store, labels, "game_id", "game_date", scratch_path(spark, "label-staging"))


def incremental_label_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Label store after applying the daily increments of every run date.

    The increments of all dates are computed as one distributed job (run dates
    joined to listed games) and upserted once; applying them day by day, in any
    order and with repeats, gives the same store.
    """
    store = store or scratch_path(spark, "label-store")
    apply_increments(spark, root, store, all_run_dates(spark, root))
    return spark.read.parquet(store).select(
        "game_id", "game_date", LABEL, "home_max_lead", "away_max_lead", "total_lead_changes", "game_volatility_score"
    )


def stream_labels(plays: DataFrame) -> DataFrame:
    """Labels and first landing time of every game in ``plays``."""
    labels = label_games(score_diffs(plays))
    landed = plays.groupBy(F.col("GAME_ID").alias("game_id")).agg(F.min("ingested_at").alias("first_landed"))
    return labels.join(landed, "game_id")


def live_summary(plays: DataFrame) -> DataFrame:
    """Latest event, score at it, largest leads and distinct plays seen per game."""
    diffs = score_diffs(plays)
    last = F.max_by(F.struct("EVENTNUM", "home_score", "away_score"), F.col("EVENTNUM"))
    return diffs.groupBy(F.col("GAME_ID").alias("game_id")).agg(
        last.alias("_l"), F.max("diff").cast("int").alias("home_max_lead"),
        F.abs(F.min("diff")).cast("int").alias("away_max_lead"), F.count(F.lit(1)).alias("plays_seen"),
    ).select(
        "game_id", F.col("_l.EVENTNUM").alias("last_eventnum"), F.col("_l.home_score").alias("home_score"),
        F.col("_l.away_score").alias("away_score"), "home_max_lead", "away_max_lead", "plays_seen",
    )


def daily_update_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Label games as their play-by-play files land; restart-safe via the checkpoint."""
    work_dir = work_dir or scratch_path(spark, "label-stream")
    job = GameResultStream(spark, work_dir, stream_labels)
    stream = read_plays_stream(spark, f"{root}/{PLAYS_FILE}", max_files_per_trigger=FILES_PER_BATCH)
    job.run(stream, f"{work_dir}/checkpoint")
    return job.results().select(
        "game_id", LABEL, "home_max_lead", "away_max_lead", "total_lead_changes", "game_volatility_score", "first_landed"
    )


def live_lead_tracker(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per game: latest event, score and largest leads, kept current as plays stream in."""
    work_dir = work_dir or scratch_path(spark, "lead-tracker")
    job = GameResultStream(spark, work_dir, live_summary)
    stream = read_plays_stream(spark, f"{root}/{PLAYS_FILE}", max_files_per_trigger=FILES_PER_BATCH)
    job.run(stream, f"{work_dir}/checkpoint")
    return job.results().select(
        "game_id", "last_eventnum", "home_score", "away_score", "home_max_lead", "away_max_lead", "plays_seen"
    )
