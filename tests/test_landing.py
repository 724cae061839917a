"""Stored tables: partitioned writes, CSV export, season reruns, incremental
form and schedule replays."""

from __future__ import annotations

import csv
import glob
import random
import tempfile

from pyspark.sql import functions as F

from courtside.operators import form as FM
from courtside.operators.games import schedule_current
from courtside.operators.team_games import team_games
from courtside.operators.prep import ImputeClipModel
from courtside.plans import landing, quality
from courtside.plans.features import pregame_feature_table, training_table
from courtside.sources.tables import read_table
from conftest import data_dir


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_labels_stored_by_season_and_exported(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="labels-", dir="/tmp")
    landing.store_labels(spark, root, out)
    assert glob.glob(f"{out}/labels/season=*")
    with open(sorted(glob.glob(f"{out}/labels_csv/*.csv"))[0]) as fh:
        header = next(csv.reader(fh))
    assert header[:2] == ["game_id", "both_teams_led_5plus"]
    stored = spark.read.parquet(f"{out}/labels")
    assert stored.count() == stored.select("game_id").distinct().count()


def test_season_rerun_replaces_only_that_season(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="seasons-", dir="/tmp")
    landing.land_seasons(spark, root, out)
    before = _sorted(spark.read.parquet(f"{out}/plays").groupBy("season").count())
    landing.land_seasons(spark, root, out, seasons=[2021])
    after = _sorted(spark.read.parquet(f"{out}/plays").groupBy("season").count())
    assert before == after
    summary = spark.read.json(f"{out}/summary")
    assert summary.count() == summary.select("season").distinct().count()


def test_incremental_form_equals_full(spark):
    root = data_dir("sf0.001")
    logs = read_table(spark, root, "game_logs")
    full = tempfile.mkdtemp(prefix="form-", dir="/tmp")
    landing.store_form(spark, root, full)
    inc = tempfile.mkdtemp(prefix="form-inc-", dir="/tmp")
    landing.store_form(spark, root, inc)
    newest = logs.where(F.to_date("GAME_DATE") >= F.lit(logs.agg(F.max(F.to_date("GAME_DATE"))).first()[0]))
    landing.store_form(spark, root, inc, new_game_logs=newest)
    cols = ["TEAM_ID", "GAME_ID", "pts_l10", "win_pct", "current_streak"]
    assert _sorted(spark.read.parquet(inc).select(*cols)) == _sorted(spark.read.parquet(full).select(*cols))
    direct = FM.team_form(team_games(logs)).select(*cols)
    assert _sorted(spark.read.parquet(full).select(*cols)) == _sorted(direct)


def test_schedule_replays_change_nothing(spark):
    root = data_dir("sf0.001")
    feed = read_table(spark, root, "schedule")
    rows = feed.collect()
    store = tempfile.mkdtemp(prefix="schedule-", dir="/tmp")
    chunks = [rows[i::3] for i in range(3)]
    random.Random(4).shuffle(chunks)
    for chunk in chunks + [chunks[0]]:
        landing.upsert_schedule(spark, spark.createDataFrame(chunk, feed.schema), store)
    want = schedule_current(feed).drop("GAME_STATUS_ID")
    assert _sorted(landing.current_schedule(spark, store)) == _sorted(want)


def test_feature_tables_are_stored_by_season_and_read_back(spark, tmp_path):
    root = data_dir("sf0.001")
    landing.store_training_table(spark, root, str(tmp_path))
    landing.store_pregame_features(spark, root, str(tmp_path))
    for name, table in (("training_table", training_table(spark, root)), ("pregame_features", pregame_feature_table(spark, root))):
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        assert glob.glob(f"{tmp_path}/{name}/season=*") and sorted(map(str, stored.select(table.columns).collect())) == sorted(map(str, table.collect()))


def test_saved_cleaning_cleans_later_games_alike(spark, tmp_path):
    root = data_dir("sf0.001")
    cleaned = quality.mean_impute_clip(spark, root, save_to=str(tmp_path / "cleaning"))
    loaded = ImputeClipModel.load(str(tmp_path / "cleaning"))
    rows = loaded.transform(quality.team_game_rows(spark, root)).select(cleaned.columns)
    assert loaded.fill_values["TOV"] > 0 and loaded.bounds["TOV"] and _sorted(rows) == _sorted(cleaned)


def test_landing_counts_each_season(spark, tmp_path):
    root = data_dir("sf0.001")
    summary = {r["season"]: r for r in landing.land_seasons(spark, root, str(tmp_path)).collect()}
    games = read_table(spark, root, "game_logs").where("SEASON_ID like '2%'").toPandas()
    plays = set(read_table(spark, root, "plays").select("GAME_ID").distinct().toPandas()["GAME_ID"])
    for season, rows in games.groupby(games["SEASON_ID"].str[1:].astype(int)):
        ids = set(rows["GAME_ID"])
        got = summary[f"{season}-{(season + 1) % 100:02d}"]
        assert (got["total_games"], got["successful_pbp"]) == (len(ids), len(ids & plays))
