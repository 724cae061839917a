"""Team-form and matchup feature jobs over the league list.

Team-games are the league list reduced to one row per team per game (latest
fetch wins). Rolling form runs within team and season; pre-game features only
ever read form from strictly earlier dates, so a game's own result never leaks
into its features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import form as FM
from courtside.operators import matchups as M
from courtside.operators.games import schedule_current
from courtside.operators.labels import LABEL, label_listed_games
from courtside.operators.strength import fixture_strength
from courtside.operators.team_games import KEY, efficiency_columns, latest_team_games, team_games
from courtside.sources.tables import read_table


def _team_games(spark: SparkSession, root: str) -> DataFrame:
    return team_games(read_table(spark, root, "game_logs"))


def form_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return FM.team_form(_team_games(spark, root), n)


def team_game_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per team per game, latest fetch kept, with the season label and a correction flag."""
    tg = latest_team_games(read_table(spark, root, "game_logs"), by_game=False)
    return tg.select(
        "TEAM_ID", "GAME_ID", F.col("game_date").alias("GAME_DATE"), "season", "MATCHUP", "WL",
        "PTS", "AST", "TOV", "PF", "PLUS_MINUS", "is_corrected",
    )


def opponent_pairing(spark: SparkSession, root: str) -> DataFrame:
    return _team_games(spark, root).select(*KEY, "opp_team_id", "DREB_OPP", "PTS_OPP")


def efficiency_metrics(spark: SparkSession, root: str) -> DataFrame:
    cols = efficiency_columns()
    return _team_games(spark, root).select(*KEY, *[v.alias(k) for k, v in cols.items()])


def rolling_stat_means(spark: SparkSession, root: str, windows: tuple[int, ...] = (10, 20),
                       stats: tuple[str, ...] = ("PTS", "TOV")) -> DataFrame:
    """Rolling means of counting stats over the last n games; pass
    ``stats=FM.COUNTING_STATS`` for all thirteen."""
    cols = FM.rolling_stat_means(list(stats), list(windows))
    names = [f"{s.lower()}_l{n}" for s in stats for n in windows]
    out = latest_team_games(read_table(spark, root, "game_logs"), by_game=False).withColumns(cols)
    return out.select(*KEY, *names)


def rolling_four_factors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    cols = FM.rolling_four_factors(n)
    return _team_games(spark, root).withColumns(cols).select(*KEY, *cols.keys())


def team_volatility_form(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    cols = FM.volatility_form(n)
    return latest_team_games(read_table(spark, root, "game_logs"), by_game=False).withColumns(cols).select(
        *KEY, *cols.keys()
    )


def current_streak(spark: SparkSession, root: str) -> DataFrame:
    tg = latest_team_games(read_table(spark, root, "game_logs"), by_game=False)
    return FM.with_streak(tg).select(*KEY, "current_streak")


def rolling_ratings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    cols = FM.rolling_ratings(n)
    return _team_games(spark, root).withColumns(cols).select(*KEY, *cols.keys())


def contextual_features(spark: SparkSession, root: str) -> DataFrame:
    tg = latest_team_games(read_table(spark, root, "game_logs"), by_game=False)
    return tg.withColumns(FM.contextual()).select(*KEY, "is_home", "rest_days", "back_to_back")


def team_form_features(spark: SparkSession, root: str) -> DataFrame:
    """Every form column at window 10, one row per team-game."""
    return form_table(spark, root).select(*KEY, F.col("game_date").alias("GAME_DATE"), *FM.FORM_COLUMNS)


def team_lead_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Rolling lead-change frequency, average largest lead and comeback rate."""
    tg = latest_team_games(read_table(spark, root, "game_logs"), by_game=False)
    games = tg.select(F.col("GAME_ID").alias("game_id")).distinct()
    labels = label_listed_games(games, read_table(spark, root, "plays"))
    away = F.coalesce(F.col("MATCHUP"), F.lit("")).contains("@")
    own = F.when(away, F.col("away_max_lead")).otherwise(F.col("home_max_lead"))
    opp = F.when(away, F.col("home_max_lead")).otherwise(F.col("away_max_lead"))
    w = FM.last_n(n)
    rows = tg.join(labels.withColumnRenamed("game_id", "GAME_ID"), "GAME_ID", "left")
    comeback = (F.col("WL") == "W") & (opp >= 5)
    return rows.select(
        *KEY,
        F.avg("total_lead_changes").over(w).alias("lead_change_freq"),
        F.avg(own).over(w).alias("avg_largest_lead"),
        F.avg(F.when(comeback, F.lit(1.0)).otherwise(F.lit(0.0))).over(w).alias("comeback_rate"),
    )


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    return M.matchup_features(form_table(spark, root))


def _pregame(spark: SparkSession, root: str) -> DataFrame:
    return M.pregame_matchups(form_table(spark, root))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled games with pre-game matchup features of both teams."""
    logs = read_table(spark, root, "game_logs")
    games = logs.select(F.col("GAME_ID").alias("game_id")).distinct()
    labels = label_listed_games(games, read_table(spark, root, "plays"))
    return M.training_rows(_pregame(spark, root), labels)


def pregame_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Pre-game features of every scheduled game: stat means, rest, form at the venue and head to head, with the label."""
    logs = read_table(spark, root, "game_logs")
    fixtures = schedule_current(read_table(spark, root, "schedule")).select("GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID")
    listed = logs.select(F.col("GAME_ID").alias("game_id")).distinct()
    labels = label_listed_games(listed, read_table(spark, root, "plays")).select(F.col("game_id").alias("GAME_ID"), LABEL)
    return M.fixture_features(fixtures, _team_games(spark, root)).join(labels, "GAME_ID", "left")


def pregame_strength(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled game's two teams rated on the season so far, opponents taken into account, with the expected home margin."""
    fixtures = schedule_current(read_table(spark, root, "schedule")).select("GAME_ID", "game_date", "HOME_TEAM_ID", "VISITOR_TEAM_ID")
    return fixture_strength(fixtures, latest_team_games(read_table(spark, root, "game_logs")))


def pregame_form_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled game's two teams with their latest form from before the game date."""
    fixtures = schedule_current(read_table(spark, root, "schedule"))
    sides = fixtures.select(
        "GAME_ID", "game_date",
        F.explode(F.array(
            F.struct(F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.lit(1).alias("is_home")),
            F.struct(F.col("VISITOR_TEAM_ID").alias("TEAM_ID"), F.lit(0).alias("is_home")),
        )).alias("s"),
    ).select("GAME_ID", "game_date", "s.*")
    form = form_table(spark, root)
    out = M.asof_latest_before(sides, form, "TEAM_ID", "game_date", "game_date", "GAME_ID", M.FORM_VALUES)
    return out.select(
        "GAME_ID", "TEAM_ID", "is_home", F.col("form.form_game_id").alias("form_game_id"),
        F.col("form.pts_l10").alias("pts_l10"), F.col("form.win_pct").alias("win_pct"),
        F.col("form.current_streak").alias("current_streak"),
        F.col("form.std_point_diff").alias("std_point_diff"),
    )
