"""Team-game rows: the league list cleaned to one row per team per game,
paired with the opponent's row, and box-score efficiency.

The list is repartitioned by game once; de-duplication (grouped by team and
game) and opponent pairing (a window over the game) both reuse that
partitioning, so pairing needs no self-join and no second shuffle. A game has
at most a handful of rows, so the per-game window is always small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import efficiency as E
from courtside.functions.calendar import parse_date, season_label

KEY = ["TEAM_ID", "GAME_ID"]


def latest_team_games(game_logs: DataFrame, by_game: bool = True) -> DataFrame:
    """One row per (TEAM_ID, GAME_ID): the latest fetched row.

    ``is_corrected`` is true when the pair had rows differing in any column
    (a correction), not for exact repeats. The latest row is the maximum of a
    struct led by ``fetched_at``, which also fixes ties deterministically.
    Adds ``game_date`` (a date) and ``season`` ('YYYY-YY').
    """
    cols = [c for c in game_logs.columns if c not in KEY and c != "fetched_at"]
    row = F.struct(F.col("fetched_at"), *[F.col(c) for c in cols])
    source = game_logs.repartition("GAME_ID") if by_game else game_logs
    return (
        source.groupBy(*KEY)
        .agg(F.max(row).alias("r"), F.min(row).alias("m"))
        .select(*KEY, "r.*", (~F.col("r").eqNullSafe(F.col("m"))).alias("is_corrected"))
        .withColumn("game_date", parse_date("GAME_DATE"))
        .withColumn("season", season_label("game_date"))
    )


def with_opponent(team_games: DataFrame, cols: tuple[str, ...] = ("DREB", "PTS")) -> DataFrame:
    """Attach the other team's row of the same game as ``opp_team_id`` and
    ``<col>_OPP``; all null when the game has only this team's row."""
    w = Window.partitionBy("GAME_ID")
    rows = F.collect_list(F.struct(F.col("TEAM_ID").alias("tid"), *[F.col(c) for c in cols])).over(w)
    others = F.array_sort(F.filter(rows, lambda s: s["tid"] != F.col("TEAM_ID")))
    opp = F.try_element_at(others, F.lit(1))
    out = team_games.withColumn("_opp", opp).withColumn("opp_team_id", F.col("_opp.tid"))
    for c in cols:
        out = out.withColumn(f"{c}_OPP", F.col(f"_opp.{c}"))
    return out.drop("_opp")


def efficiency_columns() -> dict[str, F.Column]:
    """Per-game possessions, pace, ratings and four factors; null stats read as 0,
    and without an opponent row the opponent-based figures are 0."""
    z = E.zero
    poss = E.possessions(z("FGA"), z("OREB"), z("TOV"), z("FTA"))
    has_opp = F.col("opp_team_id").isNotNull()
    return {
        "possessions": poss,
        "pace": E.pace(poss, F.col("MIN")),
        "offensive_rating": E.rating(z("PTS"), poss),
        "defensive_rating": F.when(has_opp, E.rating(z("PTS_OPP"), poss)).otherwise(F.lit(0.0)),
        "efg_pct": E.efg_pct(z("FGM"), z("FGA"), z("FG3M")),
        "tov_pct": E.tov_pct(z("TOV"), z("FGA"), z("FTA")),
        "orb_pct": F.when(has_opp, E.orb_pct(z("OREB"), z("DREB_OPP"))).otherwise(F.lit(0.0)),
        "ftr": E.ftr(z("FTM"), z("FGA")),
    }


def team_games(game_logs: DataFrame) -> DataFrame:
    """Clean team-games with the opponent's DREB and PTS attached."""
    return with_opponent(latest_team_games(game_logs))
