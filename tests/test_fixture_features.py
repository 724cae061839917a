"""Features of fixtures against hand-counted records, on a few made-up games."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.operators.form import COUNTING_STATS
from courtside.operators.matchups import fixture_features


@pytest.fixture(scope="module")
def features(spark):
    """Team 1 hosts and visits team 2 in turn, a game a day; it wins games 0 to 5 and loses the later ones."""
    rows = []
    for k in range(30):
        day, season = dt.date(2024, 1, 1) + dt.timedelta(days=k), "2023-24"
        for team in (1, 2):
            away = (team == 1) == bool(k % 2)
            won = (team == 1) == (k < 6)
            rows.append((team, f"g{k:02}", day, season, "A @ B" if away else "A vs. B", "W" if won else "L", *[float(k)] * len(COUNTING_STATS)))
    stats = ", ".join(f"{s} double" for s in COUNTING_STATS)
    games = spark.createDataFrame(rows, f"TEAM_ID long, GAME_ID string, game_date date, season string, MATCHUP string, WL string, {stats}")
    fixtures = [("f0", dt.date(2024, 1, 1), 1, 2), ("f1", dt.date(2024, 1, 5), 1, 2), ("f2", dt.date(2024, 1, 25), 1, 2), ("f3", dt.date(2024, 3, 1), 2, 3)]
    asked = spark.createDataFrame(fixtures, "GAME_ID string, game_date date, HOME_TEAM_ID long, VISITOR_TEAM_ID long")
    return {r["GAME_ID"]: r for r in fixture_features(asked, games).collect()}


def test_form_at_the_venue_covers_the_last_ten_games_there(features):
    got = {k: (r["home_venue_win_pct"], r["away_venue_win_pct"]) for k, r in features.items()}
    # Before f2 team 1 played 12 games at home and won the first 3, of which the last ten hold one.
    assert got == {"f0": (None, None), "f1": (1.0, 0.0), "f2": (0.1, 0.9), "f3": (1.0, None)}


def test_rest_and_earlier_meetings_are_from_before_the_fixture(features):
    got = {k: (r["rest_diff"], r["h2h_games"], r["h2h_home_win_pct"]) for k, r in features.items()}
    assert got == {"f0": (None, 0, None), "f1": (0, 4, 1.0), "f2": (0, 24, 0.25), "f3": (None, 0, None)}
