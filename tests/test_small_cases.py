"""Hand-worked cases for labels, form, efficiency, profiling, evaluation and the calendar.

Expected values follow from the formulas by hand; inputs are built here.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtside.operators.labels import label_histograms
from courtside.functions import calendar as C
from courtside.functions.scores import margin_value
from courtside.operators import evaluation as EV
from courtside.operators import form as FM
from courtside.operators import labels as L
from courtside.operators import prep as PR
from courtside.operators import quality as Q
from courtside.operators.plays import score_diffs
from courtside.operators.team_games import efficiency_columns

PLAYS = "GAME_ID string, EVENTNUM bigint, SCORE string, VISITORSCORE string, SCOREMARGIN string, ingested_at timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0)


def plays_df(spark, games: dict[str, list[tuple]], shuffle: bool = False, repeat: bool = False):
    rows = []
    for gid, seq in games.items():
        for i, (home, away, margin) in enumerate(seq):
            rows.append((gid, i + 1, home, away, margin, T0))
            if repeat:
                rows.append((gid, i + 1, home, away, margin, T0 + dt.timedelta(days=2)))
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, PLAYS)


def by_game(df):
    return {r["game_id"]: r.asDict() for r in df.collect()}


CASES = {
    # home null,5,5,5,x,11 / away null,0,5,10,null,10: diff 0,5,0,-5,-5,1
    "swing": [(None, None, None), ("5", "0", None), ("5", "5", None), ("5", "10", None), ("x", None, None), ("11", "10", None)],
    "short": [("0", "0", None), ("4", "0", None), ("4", "10", None)],
    "home_ahead": [("5", "0", None), ("8", "0", None), ("8", "2", None)],
    "away_ahead": [("0", "2", None), ("0", "7", None)],
}


@pytest.mark.parametrize("shuffle,repeat", [(False, False), (True, True)])
def test_labels_small_cases(spark, shuffle, repeat):
    got = by_game(L.labels_from_plays(plays_df(spark, CASES, shuffle, repeat)))
    swing = got["swing"]
    assert (swing["both_teams_led_5plus"], swing["home_max_lead"], swing["away_max_lead"], swing["total_lead_changes"]) == (True, 5, 5, 2)
    assert swing["game_volatility_score"] == pytest.approx(3.496029, abs=1e-6)
    short = got["short"]
    assert (short["both_teams_led_5plus"], short["home_max_lead"], short["away_max_lead"], short["total_lead_changes"]) == (False, 4, 6, 1)
    assert short["game_volatility_score"] == pytest.approx(4.109609, abs=1e-6)
    home = got["home_ahead"]
    assert (home["both_teams_led_5plus"], home["home_max_lead"], home["away_max_lead"], home["total_lead_changes"]) == (True, 8, 5, 0)
    assert home["game_volatility_score"] == pytest.approx(1.247219, abs=1e-6)
    away = got["away_ahead"]
    assert (away["both_teams_led_5plus"], away["home_max_lead"], away["away_max_lead"]) == (False, -2, 7)
    assert away["game_volatility_score"] == pytest.approx(2.5)


def test_clamped_leads(spark):
    clamped = by_game(L.label_games(score_diffs(plays_df(spark, CASES)), clamp=True))
    assert (clamped["home_ahead"]["home_max_lead"], clamped["home_ahead"]["away_max_lead"]) == (8, 0)
    assert clamped["home_ahead"]["both_teams_led_5plus"] is False
    assert (clamped["away_ahead"]["home_max_lead"], clamped["away_ahead"]["away_max_lead"]) == (0, 7)


def test_unlisted_game_keeps_threshold(spark):
    ids = spark.createDataFrame([("swing",), ("no_plays",)], "game_id string")
    got = by_game(L.label_listed_games(ids, plays_df(spark, CASES)))
    assert got["no_plays"]["both_teams_led_5plus"] is None
    assert got["no_plays"]["home_max_lead"] is None
    assert got["no_plays"]["threshold"] == 5


def test_margin_text_labels(spark):
    plays = plays_df(spark, {"m": [(None, None, "LAL 5"), (None, None, "TIE"), (None, None, "BOS 3")]})
    got = by_game(L.label_games(L.margin_diffs(plays)))["m"]
    assert (got["both_teams_led_5plus"], got["home_max_lead"], got["away_max_lead"], got["total_lead_changes"]) == (True, 8, 5, 0)
    assert got["game_volatility_score"] == pytest.approx(1.414214, abs=1e-6)
    signed = by_game(L.label_games(L.margin_diffs(plays.withColumn("home_abbr", F.lit("LAL")), True, cumulative=False)))["m"]
    assert (signed["both_teams_led_5plus"], signed["home_max_lead"], signed["away_max_lead"], signed["total_lead_changes"]) == (False, 5, 3, 1)
    assert signed["game_volatility_score"] == pytest.approx(3.299832, abs=1e-6)


def test_margin_value_rules(spark):
    df = spark.createDataFrame([("PHC 5",), ("TIE",), ("-3",), (None,), ("PHC x",), ("",), ("BOS  12",)], "m string")
    got = [r[0] for r in df.select(margin_value("m")).collect()]
    assert got == [5, 0, 0, 0, 0, 0, 12]
    signed = [r[0] for r in df.select(margin_value("m", F.lit("PHC"))).collect()]
    assert signed == [5, 0, 0, 0, 0, 0, -12]


def test_team_form_window_three(spark):
    rows = [(1, f"g{i}", "2023-24", dt.date(2023, 11, 1 + i), pts, pm, wl)
            for i, (pts, pm, wl) in enumerate([(100.0, 5.0, "W"), (110.0, 15.0, "W"), (90.0, -3.0, "L"),
                                               (120.0, None, None), (105.0, -20.0, "L")])]
    df = spark.createDataFrame(rows, "TEAM_ID long, GAME_ID string, season string, game_date date, PTS double, PLUS_MINUS double, WL string")
    cols = FM.rolling_stat_means(["PTS"], [3]) | FM.volatility_form(3)
    out = FM.with_streak(df.withColumns(cols)).orderBy("game_date").collect()
    expect = [
        (100, None, None, 1, 0, 1, 1, None, 0),
        (105, 7.0711, 0.6428, 0.5, 0.5, 1, 2, 7.0711, 0),
        (100, 9.0185, 1.3528, 0.6667, 0.3333, 0.6667, -1, 10, 0),
        (106.6667, 12.7279, 1.8183, 0.3333, 0.3333, 0.3333, 0, 15.2753, 1.6667),
        (105, 12.0208, 0.9617, 0.3333, 0.3333, 0, -1, 15, 0),
    ]
    names = ["pts_l3", "std_point_diff", "cv_point_diff", "close_game_pct", "blowout_pct", "win_pct", "current_streak",
             "std_pts_scored", "pts_trend"]
    for row, exp in zip(out, expect):
        for n, e in zip(names, exp):
            if e is None:
                assert row[n] is None, n
            else:
                assert row[n] == pytest.approx(e, abs=1e-4), (n, row[n], e)


def test_efficiency_case(spark):
    row = dict(FGM=40.0, FGA=80.0, FG3M=10.0, FTM=20.0, FTA=25.0, OREB=10.0, TOV=12.0, PTS=110.0, MIN=240.0,
               DREB_OPP=30.0, PTS_OPP=100.0, opp_team_id=2)
    zero = {k: 0.0 for k in row} | {"opp_team_id": 2}
    df = spark.createDataFrame([row, zero])
    got = df.select(*[v.alias(k) for k, v in efficiency_columns().items()]).collect()
    want = dict(possessions=93, pace=93, offensive_rating=118.279570, defensive_rating=107.526882, efg_pct=0.5625,
                tov_pct=0.116505, orb_pct=0.25, ftr=0.25)
    for k, v in want.items():
        assert got[0][k] == pytest.approx(v, abs=1e-6), k
        assert got[1][k] == 0.0, k


def test_profile_and_cleaning_case(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 2.0, 4.0, 100.0, None]], "x double")
    prof = Q.column_profile(df).collect()[0]
    assert (prof["missing"], prof["outliers"]) == (1, 1)
    assert prof["missing_pct"] == pytest.approx(100 / 6)
    assert (prof["lower"], prof["upper"]) == (-1.0, 7.0)
    assert prof["mean"] == pytest.approx(21.8)
    assert prof["std"] == pytest.approx(43.728709, abs=1e-6)
    dup = Q.duplicate_rows({"t": df}).collect()[0]
    assert dup["duplicates"] == 1
    mean_model = PR.ImputeClip(inputCols=["x"], strategy="mean", outliers="none").fit(df)
    assert mean_model.fill_values["x"] == pytest.approx(21.8)
    median_model = PR.ImputeClip(inputCols=["x"], strategy="median", outliers="none").fit(df)
    assert median_model.fill_values["x"] == pytest.approx(2.0)
    clip_model = PR.ImputeClip(inputCols=["x"]).fit(df)
    assert clip_model.bounds["x"] == pytest.approx([-21.025, 40.375])
    assert max(r.x for r in clip_model.transform(df).collect()) == pytest.approx(40.375)


def test_evaluation_cases(spark):
    scored = spark.createDataFrame(
        [("m", t, p, q) for t, p, q in zip([0, 1, 1, 0, 1], [0, 1, 0, 0, 1], [.2, .8, .4, .1, .9])],
        "model string, y_true int, y_pred int, y_prob double",
    )
    m = EV.classification_metrics(scored, ["model"]).collect()[0]
    assert (m.tn, m.fp, m.fn, m.tp) == (2, 0, 1, 2)
    assert (m.accuracy, m.precision, m.f1, m.specificity) == (pytest.approx(0.8), 1.0, pytest.approx(0.8), 1.0)
    assert m.recall == pytest.approx(2 / 3)
    assert EV.roc_auc(scored, ["model"]).collect()[0].roc_auc == 1.0
    assert EV.log_loss(scored, ["model"]).collect()[0].log_loss == pytest.approx(0.314660, abs=1e-6)
    bets = spark.createDataFrame(
        [("m", t, p, q) for t, p, q in zip([1, 0, 1, 1, 0], [1, 0, 1, 0, 0], [.8, .7, .9, .5, .6])],
        "model string, y_true int, y_pred int, y_prob double",
    )
    b = EV.betting_backtest(bets, ["model"]).collect()[0]
    assert (b.bets, b.wins, b.wagered) == (3, 3, 300.0)
    assert b.profit == pytest.approx(272.727273, abs=1e-6)
    assert b.roi == pytest.approx(90.909091, abs=1e-6)
    assert b.win_rate == 100.0
    ties = spark.createDataFrame(
        [("m", t, 0, q) for t, q in zip([0, 1, 0, 1], [.5, .5, .2, .9])], "model string, y_true int, y_pred int, y_prob double"
    )
    assert EV.roc_auc(ties, ["model"]).collect()[0].roc_auc == pytest.approx(0.875)


def test_calendar_cases(spark):
    dates = [dt.date(2023, 10, 1), dt.date(2023, 12, 25), dt.date(2024, 3, 15), dt.date(2023, 9, 30),
             dt.date(2024, 4, 30), dt.date(2024, 5, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(C.season_label("d"), C.in_season("d"), C.api_date("d"), C.file_date("d")).collect()
    assert [r[0] for r in got] == ["2023-24", "2023-24", "2023-24", "2022-23", "2023-24", "2023-24"]
    assert [r[1] for r in got] == [True, True, True, False, True, False]
    assert (got[1][2], got[1][3]) == ("12/25/2023", "2023-12-25")
    labels = spark.createDataFrame([(x,) for x in ["2023-24", "2023-2024", "2023", "2023-25", "1999-00"]], "l string")
    parsed = labels.select(C.parse_season_label("l").alias("p")).select("p.*").collect()
    assert [(r.start_year, r.end_year, r.is_valid) for r in parsed] == [
        (2023, 2024, True), (2023, 2024, True), (None, None, False), (2023, 2025, False), (1999, 1900, False)
    ]
    rolled = labels.select(C.parse_season_label("l", rollover=True).alias("p")).select("p.is_valid").collect()
    assert rolled[-1][0] is True


def test_chronological_split_sizes(spark):
    df = spark.createDataFrame([(f"g{i:03d}", dt.date(2024, 1, 1) + dt.timedelta(days=i // 3)) for i in range(90)],
                               "game_id string, game_date date")
    counts = {r.split: r["count"] for r in PR.chronological_split(df, "game_date", "game_id").groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 13, "test": 15}
    with pytest.raises(ValueError):
        PR.chronological_split(df, "game_date", "game_id", 0.7, 0.2, 0.2)


def test_window_of_zero_is_rejected():
    with pytest.raises(ValueError):
        FM.last_n(0)


def test_unpartitioned_window_not_used_for_fact_tables(spark, root):
    from courtside.plans import labelling

    spark.catalog.clearCache()
    plan = labelling.game_labels(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_form_windows_share_exchanges(spark, root):
    from courtside.plans import features

    spark.catalog.clearCache()  # cached tables from other tests would show up in the plan
    plan = features.team_form_features(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One exchange by game (dedup and opponent pairing), one by team and season (all windows).
    assert plan.count("Exchange hashpartitioning") <= 2, plan


def test_histogram_values_on_an_edge_belong_to_the_upper_bin(spark):
    rows = spark.createDataFrame([(0.0,), (33.0,), (44.0,)], "x double")
    held = {r["bin"] for r in label_histograms(rows, 20, ["x"]).where("games > 0").collect()}
    assert held == {1, 16, 20}
