"""Team ratings before each fixture equal a plain least-squares fit over single games."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from courtside.operators.strength import fixture_strength

LOG = "GAME_ID string, TEAM_ID long, MATCHUP string, PTS double, game_date date"


def _day(n: int) -> dt.date:
    return dt.date(2023, 10, 1) + dt.timedelta(days=n)


def _game(game: str, day: dt.date, home: int, away: int, points: tuple) -> list[tuple]:
    return [(game, home, "AAA vs. BBB", points[0], day), (game, away, "BBB @ AAA", points[1], day)]


def _plain_fit(games: list[tuple[int, int, float]]) -> tuple[dict[int, float], float]:
    """Least squares with one row per game and one per rating that pulls it to 0."""
    teams = sorted({t for home, away, _ in games for t in (home, away)})
    rows = [[(t == home) - (t == away) for t in teams] + [1] for home, away, _ in games]
    pulls = [[t == other for t in teams] + [0] for other in teams]
    fit = np.linalg.lstsq(np.array(rows + pulls, float), np.array([m for *_, m in games] + [0] * len(teams), float), rcond=None)[0]
    return dict(zip(teams, fit)), fit[-1]


def test_ratings_equal_a_plain_fit_of_earlier_games(spark):
    rng = np.random.default_rng(3)
    games = [(f"g{i}", _day(i // 3), *rng.choice(6, 2, replace=False).tolist(), rng.integers(80, 130, 2).astype(float).tolist()) for i in range(60)]
    log = [row for game in games for row in _game(*game)]
    log += _game("no points", _day(0), 1, 2, (None, 90.0)) + _game("one side", _day(0), 1, 2, (150.0, 90.0))[:1]
    log += _game("last season", _day(-1), 1, 2, (150.0, 50.0))
    fixtures = [("opener", _day(0), 1, 2), ("middle", _day(9), 3, 4), ("new team", _day(9), 3, 77), ("end", _day(40), 0, 5), ("undated", None, 1, 2)]
    got = {r.GAME_ID: r for r in fixture_strength(
        spark.createDataFrame(fixtures, "GAME_ID string, game_date date, HOME_TEAM_ID long, VISITOR_TEAM_ID long"),
        spark.createDataFrame(log, LOG)).collect()}
    assert set(got) == {f[0] for f in fixtures}
    for name in ("opener", "undated"):
        assert got[name][4:] == (0, None, None, None, None)
    for name, day, home, away in fixtures[1:4]:
        past = [(h, a, p[0] - p[1]) for _, d, h, a, p in games if d < day]
        ratings, edge = _plain_fit(past)
        h, a = ratings.get(home, 0.0), ratings.get(away, 0.0)
        assert got[name].past_games == len(past)
        assert got[name][5:] == pytest.approx((h, a, edge, edge + h - a), abs=1e-6)


def test_no_games_give_no_ratings(spark):
    fixtures = spark.createDataFrame([("g", _day(0), 1, 2)], "GAME_ID string, game_date date, HOME_TEAM_ID long, VISITOR_TEAM_ID long")
    assert fixture_strength(fixtures, spark.createDataFrame([], LOG)).first()[4:] == (0, None, None, None, None)
