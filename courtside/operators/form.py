"""Rolling team form over each team's season.

Every frame counts rows within (team, season) ordered by (game date, game id)
and includes the current game. All columns use the same partitioning and
order, so however many are requested Spark sorts the team-game table once.

A (team, season) group holds one season's games of one team, so it fits one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import efficiency as E
from courtside.operators.team_games import efficiency_columns

COUNTING_STATS = "PTS FGA FGM FG3M FTA FTM OREB DREB AST TOV STL BLK PF".split()


def team_season(team: str = "TEAM_ID", season: str = "season") -> Window:
    return Window.partitionBy(team, season).orderBy("game_date", "GAME_ID")


def last_n(n: int) -> Window:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"window must be a positive integer, got {n!r}")
    return team_season().rowsBetween(-(n - 1), Window.currentRow)


def season_to_date() -> Window:
    return team_season().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_stat_means(stats: list[str], windows: list[int]) -> dict[str, Column]:
    """``<stat>_l<n>``: mean of the non-null values over the last n games."""
    return {f"{s.lower()}_l{n}": F.avg(F.col(s)).over(last_n(n)) for n in windows for s in stats}


def game_factor_ratios() -> dict[str, Column]:
    """Per-game four factors for rolling means: 0 on a null or non-positive
    denominator, null when only the numerator is missing."""
    g = E.guarded_ratio
    fga, fta, tov, oreb = F.col("FGA"), F.col("FTA"), F.col("TOV"), F.col("OREB")
    return {
        "efg_pct": g(F.col("FGM") + 0.5 * F.col("FG3M"), fga),
        "tov_pct": g(tov, fga + 0.44 * fta + tov),
        "orb_pct": g(oreb, oreb + F.col("DREB_OPP")),
        "ftr": g(F.col("FTM"), fga),
    }


def rolling_four_factors(n: int = 10) -> dict[str, Column]:
    w = last_n(n)
    return {f"{k}_l{n}": F.avg(v).over(w) for k, v in game_factor_ratios().items()}


def rolling_ratings(n: int = 10) -> dict[str, Column]:
    eff = efficiency_columns()
    w = last_n(n)
    return {f"{k}_l{n}": F.avg(eff[k]).over(w) for k in ("pace", "offensive_rating", "defensive_rating")}


def _share(cond: Column, w: Window) -> Column:
    """Share of frame rows where ``cond`` holds; null counts as false."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))).over(w)


def volatility_form(n: int = 10) -> dict[str, Column]:
    """Spread and shares over the last n games, and the trend of points against the season to date."""
    w = last_n(n)
    pm = F.col("PLUS_MINUS")
    std = F.stddev_samp(pm).over(w)
    return {
        "std_point_diff": std,
        "cv_point_diff": std / (F.abs(F.avg(pm).over(w)) + 1),
        "close_game_pct": _share(F.abs(pm) <= 5, w),
        "blowout_pct": _share(F.abs(pm) >= 15, w),
        "win_pct": _share(F.col("WL") == "W", w),
        "std_pts_scored": F.stddev_samp("PTS").over(w),
        "pts_trend": F.avg("PTS").over(w) - F.avg("PTS").over(season_to_date()),
    }


def with_streak(df: DataFrame) -> DataFrame:
    """``current_streak``: +k after k straight wins, -k after k losses, 0 on any
    other result (which also breaks a run); restarts each season.

    Gaps and islands: a run starts wherever the result sign changes, and the
    streak is the distance from the latest run start.
    """
    w = team_season()
    sign = F.when(F.col("WL") == "W", 1).when(F.col("WL") == "L", -1).otherwise(0)
    prev = F.lag("_sign").over(w)
    return (
        df.withColumn("_sign", sign)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_start", F.when(prev.isNull() | (prev != F.col("_sign")), F.col("_rn")))
        .withColumn("_run_start", F.max("_start").over(season_to_date()))
        .withColumn("current_streak", (F.col("_sign") * (F.col("_rn") - F.col("_run_start") + 1)).cast("int"))
        .drop("_sign", "_rn", "_start", "_run_start")
    )


def contextual() -> dict[str, Column]:
    """Home flag, rest days since the previous game of the season, back-to-back."""
    rest = (F.datediff("game_date", F.lag("game_date").over(team_season())) - 1).cast("int")
    return {
        "is_home": F.when(F.coalesce(F.col("MATCHUP"), F.lit("")).contains("@"), 0).otherwise(1),
        "rest_days": rest,
        "back_to_back": F.when(rest == 0, 1).otherwise(0),
    }


def add_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


FORM_COLUMNS = [
    "pts_l10", "efg_pct_l10", "tov_pct_l10", "orb_pct_l10", "ftr_l10", "std_point_diff",
    "cv_point_diff", "close_game_pct", "blowout_pct", "win_pct", "current_streak", "std_pts_scored",
    "pts_trend", "pace_l10", "offensive_rating_l10", "defensive_rating_l10", "is_home", "rest_days",
    "back_to_back",
]


def team_form(team_games: DataFrame, n: int = 10) -> DataFrame:
    """All form columns at window ``n``, one window per team and season."""
    columns = (rolling_stat_means(COUNTING_STATS, [n]), rolling_four_factors(n), volatility_form(n), rolling_ratings(n), contextual())
    return with_streak(team_games.withColumns({name: column for part in columns for name, column in part.items()}))
