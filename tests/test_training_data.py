"""What the shared training data must do: follow newly landed games and never look ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from courtside.operators import quality
from courtside.operators.matchups import MATCHUP_FEATURES
from courtside.operators.ordering import exact_quantiles
from courtside.plans.features import training_table
from courtside.plans.quality import feature_table_profile, split_training_table


@pytest.fixture
def landed(spark, tmp_path):
    """Play-by-play and league list of the small data set, as folders that can take more files."""
    for name in ("game_logs", "plays"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_split_follows_newly_landed_games(spark, landed):
    before = split_training_table(spark, landed)
    last = before.agg(F.max(F.struct("game_date", "game_id")).alias("r")).first()["r"]["game_id"]
    for name in ("game_logs", "plays"):
        rows = spark.read.parquet(f"{landed}/{name}.parquet").where(F.col("GAME_ID") == last)
        again = rows.withColumn("GAME_ID", F.lit("0022499999"))  # an id made up for the test
        again.write.mode("append").parquet(f"{landed}/{name}.parquet")
    after = split_training_table(spark, landed)
    assert split_training_table(spark, landed) is after
    assert after.count() == before.count() + 1


def test_changing_a_game_leaves_its_own_and_earlier_features(spark, landed, tmp_path):
    table = training_table(spark, landed).toPandas().sort_values(["game_date", "game_id"]).set_index("game_id")
    day = table["game_date"].iloc[len(table) // 3]
    changed = table.index[table["game_date"] == day]
    other = tmp_path / "changed"
    spark.read.parquet(f"{landed}/plays.parquet").write.parquet(f"{other}/plays.parquet")
    logs = spark.read.parquet(f"{landed}/game_logs.parquet")
    hit = F.col("GAME_ID").isin(list(changed))
    logs.withColumns({c: F.when(hit, F.col(c) + 50).otherwise(F.col(c)) for c in ("PTS", "FGA", "TOV", "PLUS_MINUS")}).write.parquet(
        f"{other}/game_logs.parquet")
    got = training_table(spark, str(other)).toPandas().set_index("game_id").loc[table.index]
    upto = table["game_date"] <= day
    assert got[upto].equals(table[upto])
    assert not got[~upto].equals(table[~upto])


def test_quantiles_match_interpolation_between_neighbours(spark):
    rows = [(float(k * k % 17), None if k % 3 else float(k), None) for k in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_quantiles(df, {c: F.col(c) for c in "abc"}, [0.0, 0.25, 0.5, 0.75, 1.0])
    pdf = df.toPandas()
    for c in "ab":
        assert got[c] == pytest.approx(pdf[c].astype(float).quantile([0.0, 0.25, 0.5, 0.75, 1.0]).tolist())
    assert got["c"] is None


def test_profile_reads_the_training_table_that_is_there(spark, landed, monkeypatch):
    rows = split_training_table(spark, landed).count()
    monkeypatch.setattr("courtside.plans.quality.training_table", lambda *_: pytest.fail("built again"))
    profile = feature_table_profile(spark, landed).collect()
    assert rows and len(profile) == len(MATCHUP_FEATURES)


def test_repeated_rows_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_ROWS", 7)
    rows = [(k % 30, None if k % 2 else -0.0 if k < 30 else 0.0) for k in range(90)]
    tables = {"some": spark.createDataFrame(rows, "a long, b double"), "none": spark.createDataFrame([], "a long")}
    got = {r["table_name"]: tuple(r)[1:3] for r in quality.duplicate_rows(tables).collect()}
    assert got == {"some": (90, 60), "none": (0, 0)}
