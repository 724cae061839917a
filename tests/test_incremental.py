"""Daily increments and streamed labels end equal to batch labelling, whatever
the order, repeats, or where a stream stops and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.plans import daily
from courtside.sources.tables import read_table
from courtside.streaming.game_stream import GameResultStream, read_plays_stream, read_stored, upsert_by_key
from conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


LABEL_COLS = ["game_id", "both_teams_led_5plus", "home_max_lead", "away_max_lead", "total_lead_changes"]


def test_increments_in_any_order_equal_batch(spark):
    root = data_dir("sf0.001")
    dates = [r.as_of for r in daily.all_run_dates(spark, root).collect()]
    logs = read_table(spark, root, "game_logs")
    game_days = {r.d + dt.timedelta(days=1) for r in logs.select(F.to_date("GAME_DATE").alias("d")).distinct().collect()}
    chosen = sorted(d for d in dates if d in game_days)
    order = chosen + random.Random(1).sample(chosen, min(3, len(chosen)))  # repeats
    random.Random(2).shuffle(order)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    for d in order:
        daily.apply_increments(spark, root, store, spark.createDataFrame([(d,)], "as_of date"))
    stepwise = spark.read.parquet(store)
    batch = daily.incremental_label_store(spark, root)
    assert stepwise.count() == stepwise.select("game_id").distinct().count()
    assert _rows(stepwise, LABEL_COLS) == _rows(batch, LABEL_COLS)


def test_daily_rerun_changes_nothing(spark):
    root = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    as_of = daily.next_morning(spark, root)
    first = daily.run_daily_update(spark, root, store, as_of).collect()
    labels_once = _rows(spark.read.parquet(f"{store}/labels"), LABEL_COLS)
    plays_once = spark.read.parquet(f"{store}/plays").count()
    daily.run_daily_update(spark, root, store, as_of)
    assert _rows(spark.read.parquet(f"{store}/labels"), LABEL_COLS) == labels_once
    assert spark.read.parquet(f"{store}/plays").count() == plays_once
    assert first[0]["games_saved"] == len(labels_once)
    untouched = tempfile.mkdtemp(prefix="nosave-", dir="/tmp")
    daily.run_daily_update(spark, root, untouched, as_of, save=False)
    assert os.listdir(untouched) == []


def _land(df, landing: str, name: str) -> None:
    """Write ``df`` as files named ``<name>-*.parquet`` directly in the landing folder."""
    out = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    df.write.mode("overwrite").parquet(f"{out}/data")
    for i, f in enumerate(sorted(glob.glob(f"{out}/data/*.parquet"))):
        shutil.copy(f, os.path.join(landing, f"{name}-{i}.parquet"))


def test_stream_restart_equals_batch(spark):
    root = data_dir("sf0.001")
    plays = read_table(spark, root, "plays")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    secs = F.unix_seconds("ingested_at")
    cutoff = plays.select(F.percentile_approx(secs, 0.5)).first()[0]
    early = plays.where(secs <= cutoff)
    late = plays.where(secs > cutoff)
    _land(early, landing, "first")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job = daily.GameResultStream(spark, work, daily.stream_labels)
    job.run(daily.read_plays_stream(spark, landing, "*.parquet"), f"{work}/checkpoint")
    # The rest lands after the restart, plus a repeated landing of some early games.
    _land(late, landing, "second")
    _land(early.where(F.col("GAME_ID") <= F.lit(early.agg(F.min("GAME_ID")).first()[0])), landing, "again")
    job2 = daily.GameResultStream(spark, work, daily.stream_labels)
    job2.run(daily.read_plays_stream(spark, landing, "*.parquet"), f"{work}/checkpoint")
    streamed = job2.results()
    batch = daily.stream_labels(plays)
    cols = LABEL_COLS + ["first_landed"]
    assert streamed.count() == streamed.select("game_id").distinct().count()
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_a_batch_is_given_the_plays_of_the_games_it_touches(spark, tmp_path):
    """Made-up plays: the second batch completes g1 and repeats one of its plays; g2 isn't read again."""
    seen = []

    class Watched(GameResultStream):
        def process_batch(self, batch, batch_id):
            seen.append(sorted((r.GAME_ID, r.EVENTNUM, r.SCORE, r.ingested_at.day) for r in batch.collect()))
            super().process_batch(batch, batch_id)

    landings = [[("g1", 1, "2", 1), ("g1", 2, None, 1), ("g2", 1, "3", 1)], [("g1", 1, "2", 5), ("g1", 3, "9", 5)]]
    (tmp_path / "landing").mkdir()
    for k, rows in enumerate(landings):
        plays = spark.createDataFrame(rows, "GAME_ID string, EVENTNUM long, SCORE string, day int").withColumns(
            {"VISITORSCORE": F.lit(None).cast("string"), "ingested_at": F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))})
        _land(plays.drop("day").coalesce(1), str(tmp_path / "landing"), f"landing-{k}")
        job = Watched(spark, str(tmp_path / "work"), daily.live_summary)
        job.run(read_plays_stream(spark, str(tmp_path / "landing")), str(tmp_path / "checkpoint"))
    seen = [plays for plays in seen if plays]
    assert seen == [
        [("g1", 1, "2", 1), ("g1", 2, None, 1), ("g2", 1, "3", 1)],
        [("g1", 1, "2", 1), ("g1", 2, None, 1), ("g1", 3, "9", 5)]]
    assert _rows(job.results(), ["game_id", "home_score", "plays_seen"]) == [("g1", 9, 3), ("g2", 3, 1)]


def test_a_game_whose_date_changes_moves(spark, tmp_path):
    store = str(tmp_path / "store")
    for turn, rows in enumerate([[("g1", "2024-01-01", 1), ("g2", "2024-01-01", 2)], [("g1", "2024-01-03", 3)], [("g2", "2024-01-03", 4)]]):
        new = spark.createDataFrame(rows, "game_id string, game_date string, v int").withColumn("game_date", F.to_date("game_date"))
        upsert_by_key(spark, store, new, "game_id", "game_date", str(tmp_path / f"staging-{turn}"))
    kept = {(r.game_id, str(r.game_date), r.v) for r in spark.read.parquet(store).collect()}
    assert kept == {("g1", "2024-01-03", 3), ("g2", "2024-01-03", 4)}


def test_streams_read_a_folder_of_part_files(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    read_table(spark, source, "plays").repartition(7, "GAME_ID").write.parquet(str(tmp_path / "plays.parquet"))
    monkeypatch.setattr(daily, "FILES_PER_BATCH", 2)
    for job in (daily.daily_update_stream, daily.live_lead_tracker):
        columns = [c for c in job(spark, source).columns if c != "game_volatility_score"]
        assert _rows(job(spark, str(tmp_path)), columns) == _rows(job(spark, source), columns)


def test_a_game_listed_under_two_dates_is_stored_once(spark, tmp_path):
    """A made-up correction lists one game a day later."""
    source = data_dir("sf0.001")
    for name in ("plays", "box_players"):
        read_table(spark, source, name).write.parquet(f"{tmp_path}/{name}.parquet")
    logs = read_table(spark, source, "game_logs")
    played = daily.incremental_label_store(spark, source).orderBy("game_id").first()
    moved = logs.where(F.col("GAME_ID") == played.game_id).withColumns({
        "GAME_DATE": F.date_format(F.date_add("GAME_DATE", 1), "yyyy-MM-dd"), "fetched_at": F.col("fetched_at") + F.expr("interval 9 days")})
    logs.unionByName(moved).write.parquet(f"{tmp_path}/game_logs.parquet")
    stored = daily.incremental_label_store(spark, str(tmp_path)).where(F.col("game_id") == played.game_id).collect()
    assert [r.game_date for r in stored] == [played.game_date + dt.timedelta(days=1)]


def test_a_store_that_cannot_be_read_is_not_taken_for_missing(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_stored(spark, str(tmp_path / "store"))
    assert read_stored(spark, str(tmp_path / "none")) is None
