-- Training rows split 70/15/15 by game date then game id.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
), tg AS (
  SELECT a.*, CAST(a.GAME_DATE AS DATE) AS gdate,
         CASE WHEN month(CAST(a.GAME_DATE AS DATE)) >= 10 THEN year(CAST(a.GAME_DATE AS DATE))
              ELSE year(CAST(a.GAME_DATE AS DATE)) - 1 END AS sy,
         o.TEAM_ID AS opp_team_id, o.DREB AS DREB_OPP, o.PTS AS PTS_OPP
  FROM tg0 a LEFT JOIN tg0 o ON a.GAME_ID = o.GAME_ID AND a.TEAM_ID <> o.TEAM_ID
), eff AS (
  SELECT *,
    coalesce(FGA, 0) - coalesce(OREB, 0) + coalesce(TOV, 0) + 0.44 * coalesce(FTA, 0) AS poss
  FROM tg
), eff2 AS (
  SELECT *,
    CASE WHEN coalesce(MIN, 0) <> 0 THEN poss / (MIN / 5) * 48 ELSE 0.0 END AS pace,
    CASE WHEN poss <> 0 THEN 100 * coalesce(PTS, 0) / poss ELSE 0.0 END AS offensive_rating,
    CASE WHEN opp_team_id IS NOT NULL AND poss <> 0 THEN 100 * coalesce(PTS_OPP, 0) / poss ELSE 0.0 END AS defensive_rating,
    CASE WHEN coalesce(FGA, 0) <> 0 THEN (coalesce(FGM, 0) + 0.5 * coalesce(FG3M, 0)) / coalesce(FGA, 0) ELSE 0.0 END AS efg_pct,
    CASE WHEN coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0) <> 0
         THEN coalesce(TOV, 0) / (coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0)) ELSE 0.0 END AS tov_pct,
    CASE WHEN opp_team_id IS NOT NULL AND coalesce(OREB, 0) + coalesce(DREB_OPP, 0) <> 0
         THEN coalesce(OREB, 0) / (coalesce(OREB, 0) + coalesce(DREB_OPP, 0)) ELSE 0.0 END AS orb_pct,
    CASE WHEN coalesce(FGA, 0) <> 0 THEN coalesce(FTM, 0) / coalesce(FGA, 0) ELSE 0.0 END AS ftr,
    CASE WHEN FGA > 0 THEN (FGM + 0.5 * FG3M) / FGA ELSE 0.0 END AS g_efg,
    CASE WHEN FGA + 0.44 * FTA + TOV > 0 THEN TOV / (FGA + 0.44 * FTA + TOV) ELSE 0.0 END AS g_tov,
    CASE WHEN OREB + DREB_OPP > 0 THEN OREB / (OREB + DREB_OPP) ELSE 0.0 END AS g_orb,
    CASE WHEN FGA > 0 THEN FTM / FGA ELSE 0.0 END AS g_ftr,
    CASE WHEN WL = 'W' THEN 1 WHEN WL = 'L' THEN -1 ELSE 0 END AS sgn
  FROM eff
), runs AS (
  SELECT *, sum(CASE WHEN lag_sgn IS NULL OR lag_sgn <> sgn THEN 1 ELSE 0 END)
              OVER (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID ROWS UNBOUNDED PRECEDING) AS run_id
  FROM (SELECT *, lag(sgn) OVER (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID) AS lag_sgn FROM eff2)
), form AS (
  SELECT TEAM_ID, GAME_ID, gdate, sy, MATCHUP,
    avg(PTS) OVER t10 AS pts_l10,
    avg(g_efg) OVER t10 AS efg_pct_l10,
    avg(g_tov) OVER t10 AS tov_pct_l10,
    avg(g_orb) OVER t10 AS orb_pct_l10,
    avg(g_ftr) OVER t10 AS ftr_l10,
    stddev_samp(PLUS_MINUS) OVER t10 AS std_point_diff,
    stddev_samp(PLUS_MINUS) OVER t10 / (abs(avg(PLUS_MINUS) OVER t10) + 1) AS cv_point_diff,
    avg(CASE WHEN abs(PLUS_MINUS) <= 5 THEN 1.0 ELSE 0.0 END) OVER t10 AS close_game_pct,
    avg(CASE WHEN abs(PLUS_MINUS) >= 15 THEN 1.0 ELSE 0.0 END) OVER t10 AS blowout_pct,
    avg(CASE WHEN WL = 'W' THEN 1.0 ELSE 0.0 END) OVER t10 AS win_pct,
    CAST(sgn * row_number() OVER (PARTITION BY TEAM_ID, sy, run_id ORDER BY gdate, GAME_ID) AS INTEGER) AS current_streak,
    stddev_samp(PTS) OVER t10 AS std_pts_scored,
    avg(PTS) OVER t10 - avg(PTS) OVER (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID ROWS UNBOUNDED PRECEDING) AS pts_trend,
    avg(pace) OVER t10 AS pace_l10,
    avg(offensive_rating) OVER t10 AS offensive_rating_l10,
    avg(defensive_rating) OVER t10 AS defensive_rating_l10,
    CASE WHEN coalesce(MATCHUP, '') LIKE '%@%' THEN 0 ELSE 1 END AS is_home,
    CAST(date_diff('day', lag(gdate) OVER (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID), gdate) - 1 AS INTEGER) AS rest_days
  FROM runs
  WINDOW t10 AS (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), form2 AS (
  SELECT *, CASE WHEN rest_days = 0 THEN 1 ELSE 0 END AS back_to_back FROM form
), ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), d AS (
  SELECT GAME_ID, EVENTNUM,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
       - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS diff
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nz AS (
  SELECT GAME_ID, sign(diff) AS sg, lag(sign(diff)) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM) AS psg
  FROM d WHERE diff <> 0
), lc AS (
  SELECT GAME_ID, count(*) FILTER (WHERE psg IS NOT NULL AND sg <> psg) AS n FROM nz GROUP BY GAME_ID
), agg AS (
  SELECT GAME_ID, max(diff) AS hm, abs(min(diff)) AS am, stddev_pop(diff) AS vol FROM d GROUP BY GAME_ID
), lab AS (
  SELECT agg.GAME_ID, (hm >= 5 AND am >= 5) AS lbl, hm, am, coalesce(lc.n, 0) AS chg, vol
  FROM agg LEFT JOIN lc ON agg.GAME_ID = lc.GAME_ID
)
, fx AS (SELECT GAME_ID, TEAM_ID, is_home, gdate AS fdate FROM form2)
, pre AS (
  SELECT f.GAME_ID, f.TEAM_ID, f.is_home, f.fdate,
         arg_max(r.GAME_ID, (r.gdate, r.GAME_ID)) AS form_game_id
  FROM fx f LEFT JOIN form2 r ON r.TEAM_ID = f.TEAM_ID AND r.gdate < f.fdate
  GROUP BY f.GAME_ID, f.TEAM_ID, f.is_home, f.fdate
), pre2 AS (
  SELECT pre.GAME_ID, pre.TEAM_ID, pre.is_home, pre.fdate, pre.form_game_id, r.* EXCLUDE (GAME_ID, TEAM_ID, is_home)
  FROM pre LEFT JOIN form2 r ON r.TEAM_ID = pre.TEAM_ID AND r.GAME_ID = pre.form_game_id
)
, sides AS (
  SELECT GAME_ID, count(*) FILTER (WHERE is_home = 1) AS nh, count(*) FILTER (WHERE is_home = 0) AS na FROM fx GROUP BY GAME_ID
)
, tt AS (SELECT h.GAME_ID AS game_id, h.fdate AS game_date, lab.lbl AS both_teams_led_5plus, 
    h.efg_pct_l10 - a.efg_pct_l10 AS efg_pct_l10_diff,
    h.tov_pct_l10 - a.tov_pct_l10 AS tov_pct_l10_diff,
    h.orb_pct_l10 - a.orb_pct_l10 AS orb_pct_l10_diff,
    h.ftr_l10 - a.ftr_l10 AS ftr_l10_diff,
    abs(h.pts_l10 - a.pts_l10) AS competitive_balance,
    abs(h.win_pct - a.win_pct) AS win_pct_diff,
    CAST(CASE WHEN abs(h.win_pct - a.win_pct) < 0.15 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS evenly_matched,
    h.std_point_diff + a.std_point_diff AS combined_volatility,
    (h.close_game_pct + a.close_game_pct) / 2 AS combined_close_game_pct,
    (h.pace_l10 + a.pace_l10) / 2 AS combined_pace,
    abs(h.pace_l10 - a.pace_l10) AS pace_diff,
    h.offensive_rating_l10 - a.defensive_rating_l10 AS home_off_vs_away_def,
    a.offensive_rating_l10 - h.defensive_rating_l10 AS away_off_vs_home_def,
    (h.blowout_pct + a.blowout_pct) / 2 AS combined_blowout_pct,
    CAST(h.current_streak - a.current_streak AS DOUBLE) AS momentum_diff
FROM sides s JOIN pre2 h ON h.GAME_ID = s.GAME_ID AND h.is_home = 1 JOIN pre2 a ON a.GAME_ID = s.GAME_ID AND a.is_home = 0
JOIN lab ON lab.GAME_ID = s.GAME_ID
WHERE s.nh = 1 AND s.na = 1 AND lab.lbl IS NOT NULL)
, ranked AS (SELECT *, row_number() OVER (ORDER BY game_date, game_id) AS pos, count(*) OVER () AS n FROM tt)
, sp AS (SELECT *, CASE WHEN pos <= floor(n * 0.7) THEN 'train' WHEN pos <= floor(n * 0.7) + floor(n * 0.15) THEN 'validation' ELSE 'test' END AS split FROM ranked)
SELECT game_id, game_date, split FROM sp
