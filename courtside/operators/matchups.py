"""Pre-game form and matchup features.

``asof_latest_before`` is the as-of join Spark lacks, written as a union and a
running window: fixtures and form rows of a team are interleaved by date, a
fixture sorting before form rows of its own date, and each fixture takes the
last form row seen so far. No pairs are enumerated and no range join is built.

Home and away sides of a game are paired with one group-by on the game id
(two rows per game), not a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.form import COUNTING_STATS, rolling_stat_means
from courtside.operators.labels import LABEL
from courtside.operators.ordering import forward_fill

FACTORS = ["efg_pct", "tov_pct", "orb_pct", "ftr"]

MATCHUP_FEATURES = [
    "efg_pct_l10_diff", "tov_pct_l10_diff", "orb_pct_l10_diff", "ftr_l10_diff",
    "competitive_balance", "win_pct_diff", "evenly_matched", "combined_volatility",
    "combined_close_game_pct", "combined_pace", "pace_diff", "home_off_vs_away_def",
    "away_off_vs_home_def", "combined_blowout_pct", "momentum_diff",
]


def asof_latest_before(
    fixtures: DataFrame,
    form: DataFrame,
    team: str,
    fixture_date: str,
    form_date: str,
    form_key: str,
    values: list[str],
) -> DataFrame:
    """For every fixture row, the team's latest form row dated strictly before
    ``fixture_date`` (latest by date, then ``form_key``), in any season.

    Returns the fixture columns plus ``form`` (a struct of ``form_key`` as
    ``form_game_id`` and ``values``), null when the team has no earlier row.
    """
    fixture_cols = fixtures.columns
    f = fixtures.select(
        F.col(team).alias("_team"), F.col(fixture_date).alias("_date"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_fkey"), F.struct(*fixture_cols).alias("_fixture"),
    )
    r = form.select(
        F.col(team).alias("_team"), F.col(form_date).alias("_date"), F.lit(1).alias("_kind"),
        F.col(form_key).cast("string").alias("_fkey"),
        F.struct(F.col(form_key).alias("form_game_id"), *[F.col(v) for v in values]).alias("_form"),
    )
    both = f.unionByName(r, allowMissingColumns=True)
    filled = forward_fill(both, ["_date", "_kind", "_fkey"], ["_form"], part=["_team"], default=None)
    return filled.where(F.col("_kind") == 0).select("_fixture.*", F.col("_form").alias("form"))


def asof_self_before(
    rows: DataFrame, team: str, date: str, key: str, values: list[str], keep: list[str],
) -> DataFrame:
    """For every row, the same team's latest row dated strictly before it.

    The special case of ``asof_latest_before`` where the fixtures are the form
    rows themselves: each row is emitted twice (as a fixture and as a form
    row) with one ``explode``, so the table is scanned and shuffled once.
    The running "last form row" is a bucketed forward fill, so a team with
    very many games is several tasks' work.
    """
    form = F.struct(F.col(key).alias("form_game_id"), *[F.col(v) for v in values])
    both = rows.select(
        F.col(team).alias("_team"), F.col(date).alias("_date"),
        F.struct(*[F.col(c) for c in keep]).alias("_fixture"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_kind"),
        F.col(key).cast("string").alias("_key"), form.alias("_f"),
    )
    is_form = F.col("_kind") == 1
    both = both.select(
        "_team", "_date", "_fixture", "_kind",
        F.when(is_form, F.col("_key")).alias("_fkey"), F.when(is_form, F.col("_f")).alias("_form"),
    )
    filled = forward_fill(both, ["_date", "_kind", "_fkey"], ["_form"], part=["_team"], default=None)
    return filled.where(F.col("_kind") == 0).select("_fixture.*", F.col("_form").alias("form"))


def pair_sides(rows: DataFrame, game: str, is_home: str, side: Column, keep: list[str] | None = None) -> DataFrame:
    """One row per game with ``h`` and ``a`` structs, for games with exactly
    one home and one away row."""
    keep = keep or []
    home = F.col(is_home) == 1
    return (
        rows.groupBy(game)
        .agg(
            F.count_if(home).alias("_nh"),
            F.count_if(~home).alias("_na"),
            F.first(F.when(home, side), ignorenulls=True).alias("h"),
            F.first(F.when(~home, side), ignorenulls=True).alias("a"),
            *[F.first(k, ignorenulls=True).alias(k) for k in keep],
        )
        .where((F.col("_nh") == 1) & (F.col("_na") == 1))
        .drop("_nh", "_na")
    )


def matchup_columns(h: str = "h", a: str = "a", n: int = 10) -> dict[str, Column]:
    """Matchup features from home form ``h`` and away form ``a`` (structs)."""
    def H(c: str) -> Column:
        return F.col(f"{h}.{c}")

    def A(c: str) -> Column:
        return F.col(f"{a}.{c}")

    win_diff = F.abs(H("win_pct") - A("win_pct"))
    cols = {f"{f}_l{n}_diff": H(f"{f}_l{n}") - A(f"{f}_l{n}") for f in FACTORS}
    cols.update({
        "competitive_balance": F.abs(H(f"pts_l{n}") - A(f"pts_l{n}")),
        "win_pct_diff": win_diff,
        "evenly_matched": F.when(win_diff < 0.15, F.lit(1.0)).otherwise(F.lit(0.0)),
        "combined_volatility": H("std_point_diff") + A("std_point_diff"),
        "combined_close_game_pct": (H("close_game_pct") + A("close_game_pct")) / 2,
        "combined_pace": (H(f"pace_l{n}") + A(f"pace_l{n}")) / 2,
        "pace_diff": F.abs(H(f"pace_l{n}") - A(f"pace_l{n}")),
        "home_off_vs_away_def": H(f"offensive_rating_l{n}") - A(f"defensive_rating_l{n}"),
        "away_off_vs_home_def": A(f"offensive_rating_l{n}") - H(f"defensive_rating_l{n}"),
        "combined_blowout_pct": (H("blowout_pct") + A("blowout_pct")) / 2,
        "momentum_diff": (H("current_streak") - A("current_streak")).cast("double"),
    })
    return cols


FORM_VALUES = [
    "pts_l10", "efg_pct_l10", "tov_pct_l10", "orb_pct_l10", "ftr_l10", "std_point_diff",
    "close_game_pct", "blowout_pct", "win_pct", "current_streak", "pace_l10",
    "offensive_rating_l10", "defensive_rating_l10",
]


def matchup_features(form: DataFrame) -> DataFrame:
    """Pair each game's home and away form rows (the rows of the game itself)."""
    side = F.struct(*[F.col(c) for c in FORM_VALUES])
    paired = pair_sides(form, "GAME_ID", "is_home", side)
    cols = matchup_columns()
    return paired.select(F.col("GAME_ID").alias("game_id"), *[cols[c].alias(c) for c in MATCHUP_FEATURES])


def pregame_matchups(form: DataFrame) -> DataFrame:
    """Per game with one home and one away row: matchup features built from
    each side's latest form strictly before the game date."""
    keep = ["TEAM_ID", "GAME_ID", "game_date", "is_home"]
    sided = asof_self_before(form, "TEAM_ID", "game_date", "GAME_ID", FORM_VALUES, keep)
    paired = pair_sides(sided, "GAME_ID", "is_home", F.col("form"), keep=["game_date"])
    cols = matchup_columns()
    return paired.select(
        F.col("GAME_ID").alias("game_id"), "game_date", *[cols[c].alias(c) for c in MATCHUP_FEATURES]
    )


def training_rows(matchups: DataFrame, labels: DataFrame) -> DataFrame:
    """Matchups of labelled games: key, date, label and features only."""
    return matchups.join(labels.where(F.col(LABEL).isNotNull()).select("game_id", LABEL), "game_id").select(
        "game_id", "game_date", LABEL, *MATCHUP_FEATURES
    )


def _past_records(team_games: DataFrame, n: int) -> DataFrame:
    """What is known after each game, under the keys that fixtures look it up by.

    Three kinds of rows, told apart by ``about``: a team's stat means of the season
    and the date it last played, its win share of the last ``n`` games at home or
    away, and how its games against one opponent went so far.
    """
    away = F.coalesce(F.col("MATCHUP"), F.lit("")).contains("@")
    won = F.when(F.col("WL") == "W", 1.0).otherwise(0.0)
    stats = rolling_stat_means(COUNTING_STATS, [n])
    games = team_games.withColumns({"venue": F.when(away, "away").otherwise("home"), "won": won})
    form = games.withColumns(stats).select(
        F.lit("form").alias("about"), "TEAM_ID", "game_date", "GAME_ID", F.col("game_date").alias("played"), *stats)
    at_venue = Window.partitionBy("TEAM_ID", "venue").orderBy("game_date", "GAME_ID").rowsBetween(-(n - 1), 0)
    venue = games.select(F.col("venue").alias("about"), "TEAM_ID", "game_date", "GAME_ID", F.avg("won").over(at_venue).alias("win_share"))
    sides = games.select("GAME_ID", F.col("TEAM_ID").alias("against"))
    so_far = Window.partitionBy("TEAM_ID", "against").orderBy("game_date", "GAME_ID").rowsBetween(Window.unboundedPreceding, 0)
    meetings = games.join(sides, "GAME_ID").where(F.col("against") != F.col("TEAM_ID")).select(
        F.concat(F.lit("against "), "against").alias("about"), "TEAM_ID", "game_date", "GAME_ID",
        F.count("won").over(so_far).alias("games"), F.avg("won").over(so_far).alias("win_share"))
    return form.unionByName(venue, allowMissingColumns=True).unionByName(meetings, allowMissingColumns=True)


def fixture_features(fixtures: DataFrame, team_games: DataFrame, n: int = 10) -> DataFrame:
    """Each fixture with what was known of its teams before its date.

    Both sides' stat means (``home_`` and ``away_``), the difference of their days
    since the last game, the home side's win share at home and the visitor's away,
    and their earlier meetings. All of it is looked up in one as-of pass, keyed by team
    and by what is asked; games of the fixture's own day or later are never seen.
    Nulls where a side has no such game; ``h2h_games`` is 0 then.
    """
    home, away = F.col("HOME_TEAM_ID"), F.col("VISITOR_TEAM_ID")
    asked = {
        "home": (home, F.lit("form")), "away": (away, F.lit("form")), "home_venue": (home, F.lit("home")),
        "away_venue": (away, F.lit("away")), "meetings": (home, F.concat(F.lit("against "), away)),
    }
    key = F.concat_ws(" ", "TEAM_ID", "about")
    lookups = fixtures.select("GAME_ID", "game_date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("role"), F.concat_ws(" ", team, about).alias("key")) for name, (team, about) in asked.items()])))
    known = _past_records(team_games, n).withColumn("key", key)
    means = [f"{s.lower()}_l{n}" for s in COUNTING_STATS]
    found = asof_latest_before(lookups, known, "key", "game_date", "game_date", "GAME_ID", ["played", "games", "win_share", *means])
    rows = found.groupBy("GAME_ID").agg(*[F.first(F.when(F.col("role") == name, F.col("form")), ignorenulls=True).alias(name) for name in asked])
    return fixtures.join(rows, "GAME_ID").select(
        "GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID",
        *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in ("home", "away") for m in means],
        (F.datediff("game_date", "home.played") - F.datediff("game_date", "away.played")).alias("rest_diff"),
        F.col("home_venue.win_share").alias("home_venue_win_pct"), F.col("away_venue.win_share").alias("away_venue_win_pct"),
        F.coalesce("meetings.games", F.lit(0)).cast("long").alias("h2h_games"), F.col("meetings.win_share").alias("h2h_home_win_pct"))
