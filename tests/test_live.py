"""The state of games in progress and what earlier games say about them, on made-up games."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.operators.live import live_chances


def test_only_games_of_earlier_days_in_the_same_state_count(spark):
    swing = [(1, 1, "11:30", "6", "0"), (2, 1, "10:30", "6", "12"), (3, 4, "0:00", "90", "91")]
    steady = [(0, 1, "12:00", "0", "0"), (1, 1, "11:30", "6", "0"), (2, 4, "0:00", "90", "80")]
    games = {"a": (1, swing), "b": (2, steady), "c": (2, swing), "d": (3, swing)}
    rows = [(g, *play) for g, (_, plays) in games.items() for play in plays]
    plays = spark.createDataFrame(rows, "GAME_ID string, EVENTNUM long, PERIOD int, PCTIMESTRING string, SCORE string, VISITORSCORE string")
    plays = plays.unionByName(plays.limit(3)).withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
    dates = spark.createDataFrame([(g, dt.date(2024, 1, day)) for g, (day, _) in games.items()], "GAME_ID string, game_date date")
    got = {(r.GAME_ID, r.minute): tuple(r)[2:] for r in live_chances(plays, dates).collect()}
    assert len(got) == 4 * 48
    assert got["a", 1] == (6, True, False, 0, None)
    assert got["b", 1] == got["c", 1] == (6, True, False, 1, 1.0)  # not each other, though played on the same day
    assert got["d", 1] == (6, True, False, 3, 2 / 3)
    assert got["d", 2] == got["d", 47] == (-6, True, True, 2, 1.0)
    assert got["b", 48] == (10, True, False, 0, None)
