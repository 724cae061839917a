"""As-of form against a search through all earlier games, and windows over groups with null keys."""

from __future__ import annotations

from courtside.operators import form as FM
from courtside.operators import matchups as M
from courtside.operators.ordering import forward_fill, running_sums
from courtside.operators.team_games import team_games
from courtside.sources.tables import read_table


def test_asof_form_is_the_latest_earlier_game(spark, root):
    form = FM.team_form(team_games(read_table(spark, root, "game_logs"))).cache()
    keep = ["TEAM_ID", "GAME_ID", "game_date", "is_home"]
    got = {(r.TEAM_ID, r.GAME_ID): r.form for r in
           M.asof_self_before(form, "TEAM_ID", "game_date", "GAME_ID", M.FORM_VALUES, keep).collect()}
    games = sorted((r.TEAM_ID, r.game_date, r.GAME_ID) for r in form.select("TEAM_ID", "game_date", "GAME_ID").collect())
    for team, date, game in games:
        earlier = [g for t, d, g in games if t == team and d < date]
        assert (got[team, game] and got[team, game].form_game_id) == (earlier[-1] if earlier else None)


def test_rows_with_null_group_keys_stay(spark):
    rows = spark.createDataFrame([(None, 1, 2.0), (None, 2, None), ("a", 1, None), ("a", 2, 5.0)], "g string, k int, x double")
    sums = {(r.g, r.k): r.x_cum for r in running_sums(rows, ["g"], ["k"], ["x"], buckets=3).collect()}
    assert sums == {(None, 1): 2.0, (None, 2): 2.0, ("a", 1): None, ("a", 2): 5.0}
    filled = {(r.g, r.k): r.x for r in forward_fill(rows, ["k"], ["x"], part=["g"], buckets=3).collect()}
    assert filled == {(None, 1): 2.0, (None, 2): 2.0, ("a", 1): 0.0, ("a", 2): 5.0}
