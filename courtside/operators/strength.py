"""Team strength adjusted for opponents: ratings fitted to the margins of earlier games.

A game's expected margin is the home edge plus the home side's rating less the
visitor's. For every date asked, ratings and edge minimise the squared errors
over the season's games before that date, plus the sum of squared ratings.

Such a fit only needs how often each pair met and by how much the home side won
in sum. Spark adds that up per date and pair, so a season's task holds rows
for dates and pairs of teams, not for games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.calendar import season_start_year
from courtside.operators.matchups import pair_sides

RATINGS = "game_date date, past_games long, home_edge double, ratings map<bigint,double>"


def home_margins(team_games: DataFrame) -> DataFrame:
    """(game_date, home, away, margin) of games with one home and one away row, both with points."""
    is_home = F.when(F.col("MATCHUP").contains("@"), 0).otherwise(1)
    sides = pair_sides(team_games.withColumn("is_home", is_home), "GAME_ID", "is_home", F.struct("TEAM_ID", "PTS", "game_date"))
    return sides.select(
        F.greatest("h.game_date", "a.game_date").alias("game_date"), F.col("h.TEAM_ID").alias("home"), F.col("a.TEAM_ID").alias("away"),
        (F.col("h.PTS") - F.col("a.PTS")).alias("margin")).where(F.col("margin").isNotNull())


def _fit_dates(season: pd.DataFrame) -> pd.DataFrame:
    played = season[season["games"] > 0]
    teams = np.unique(played[["home", "away"]].to_numpy())
    edge = len(teams)
    squares, products, games = np.diag(np.r_[np.ones(edge), 0.0]), np.zeros(edge + 1), 0
    fits = []
    for date, rows in season.groupby("game_date", sort=True):
        if (rows["games"] == 0).any() and games:
            fit = np.linalg.solve(squares, products)
            fits.append((date, games, fit[edge], dict(zip(teams.tolist(), fit[:edge].tolist()))))
        rows = rows[rows["games"] > 0]
        design = np.zeros((len(rows), edge + 1))
        design[np.arange(len(rows)), np.searchsorted(teams, rows["home"])] = 1
        design[np.arange(len(rows)), np.searchsorted(teams, rows["away"])] = -1
        design[:, edge] = 1
        squares += design.T @ (design * rows["games"].to_numpy()[:, None])
        products += design.T @ rows["margin"].to_numpy()
        games += int(rows["games"].sum())
    return pd.DataFrame(fits, columns=["game_date", "past_games", "home_edge", "ratings"])


def ratings_before(dates: DataFrame, margins: DataFrame) -> DataFrame:
    """For every ``game_date`` of ``dates``: ratings from the season's games before it; no row for a date without any."""
    met = margins.groupBy("game_date", "home", "away").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))
    asked = dates.select("game_date").where(F.col("game_date").isNotNull()).distinct().select(
        "game_date", *(F.lit(0).cast("long").alias(c) for c in ("home", "away", "games")), F.lit(0.0).alias("margin"))
    rows = met.where(F.col("game_date").isNotNull()).unionByName(asked)
    return rows.groupBy(season_start_year("game_date").alias("season")).applyInPandas(_fit_dates, RATINGS)


def fixture_strength(fixtures: DataFrame, team_games: DataFrame) -> DataFrame:
    """Both sides' ratings before each fixture, the home edge and the expected home margin.

    A side that hasn't played this season is rated 0; before a season's first
    game all four are null and ``past_games`` is 0. Games of the fixture's own day are never seen.
    """
    rated = fixtures.join(ratings_before(fixtures, home_margins(team_games)), "game_date", "left")
    known = F.col("past_games").isNotNull()

    def rating(team: str) -> F.Column:
        return F.when(known, F.coalesce(F.try_element_at("ratings", F.col(team)), F.lit(0.0)))

    home, away = rating("HOME_TEAM_ID"), rating("VISITOR_TEAM_ID")
    return rated.select(
        "GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID", F.coalesce("past_games", F.lit(0)).cast("long").alias("past_games"),
        F.round(home, 6).alias("home_rating"), F.round(away, 6).alias("away_rating"), F.round("home_edge", 6).alias("home_edge"),
        F.round(F.col("home_edge") + home - away, 6).alias("expected_margin"))
