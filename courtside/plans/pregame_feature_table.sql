-- Pre-game features of every scheduled game: both sides' stat means, rest, venue form and earlier meetings, with the label.
WITH tg AS (
  SELECT *, CAST(GAME_DATE AS DATE) AS gdate, coalesce(contains(MATCHUP, '@'), false) AS away,
         CASE WHEN WL = 'W' THEN 1.0 ELSE 0.0 END AS won,
         year(CAST(GAME_DATE AS DATE)) - CASE WHEN month(CAST(GAME_DATE AS DATE)) >= 10 THEN 0 ELSE 1 END AS sy
  FROM (SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_ FROM game_logs)
  WHERE rn_ = 1
), form AS (
  SELECT TEAM_ID, GAME_ID, gdate,
    avg(PTS) OVER w AS pts, avg(FGA) OVER w AS fga, avg(FGM) OVER w AS fgm, avg(FG3M) OVER w AS fg3m, avg(FTA) OVER w AS fta,
    avg(FTM) OVER w AS ftm, avg(OREB) OVER w AS oreb, avg(DREB) OVER w AS dreb, avg(AST) OVER w AS ast, avg(TOV) OVER w AS tov,
    avg(STL) OVER w AS stl, avg(BLK) OVER w AS blk, avg(PF) OVER w AS pf
  FROM tg WINDOW w AS (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), fx AS (
  SELECT GAME_ID, CAST(substr(GAME_DATE_EST, 1, 10) AS DATE) AS game_date, HOME_TEAM_ID, VISITOR_TEAM_ID
  FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY updated_at DESC) AS rn FROM schedule) WHERE rn = 1
), home_last AS (
  SELECT f.GAME_ID, arg_max(r, (r.gdate, r.GAME_ID)) AS r FROM fx f JOIN form r ON r.TEAM_ID = f.HOME_TEAM_ID AND r.gdate < f.game_date GROUP BY f.GAME_ID
), away_last AS (
  SELECT f.GAME_ID, arg_max(r, (r.gdate, r.GAME_ID)) AS r FROM fx f JOIN form r ON r.TEAM_ID = f.VISITOR_TEAM_ID AND r.gdate < f.game_date GROUP BY f.GAME_ID
), venue AS (
  SELECT GAME_ID, avg(won) FILTER (WHERE at_home) AS h, avg(won) FILTER (WHERE NOT at_home) AS a
  FROM (SELECT f.GAME_ID, t.won, t.TEAM_ID = f.HOME_TEAM_ID AS at_home,
               row_number() OVER (PARTITION BY f.GAME_ID, t.TEAM_ID ORDER BY t.gdate DESC, t.GAME_ID DESC) AS k
        FROM fx f JOIN tg t ON t.gdate < f.game_date AND ((t.TEAM_ID = f.HOME_TEAM_ID AND NOT t.away) OR (t.TEAM_ID = f.VISITOR_TEAM_ID AND t.away)))
  WHERE k <= 10 GROUP BY GAME_ID
), met AS (
  SELECT f.GAME_ID, count(*) AS n, avg(h.won) AS share
  FROM fx f JOIN tg h ON h.TEAM_ID = f.HOME_TEAM_ID AND h.gdate < f.game_date JOIN tg v ON v.GAME_ID = h.GAME_ID AND v.TEAM_ID = f.VISITOR_TEAM_ID
  GROUP BY f.GAME_ID
), ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays WHERE GAME_ID IN (SELECT GAME_ID FROM game_logs)
), lead AS (
  SELECT GAME_ID, max(d) >= 5 AND min(d) <= -5 AS both_teams_led_5plus
  FROM (SELECT GAME_ID, coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
                      - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS d
        FROM ev WHERE rn = 1 WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  GROUP BY GAME_ID
)
SELECT f.GAME_ID, f.game_date, f.HOME_TEAM_ID, f.VISITOR_TEAM_ID,
  h.r.pts AS home_pts_l10, h.r.fga AS home_fga_l10, h.r.fgm AS home_fgm_l10, h.r.fg3m AS home_fg3m_l10, h.r.fta AS home_fta_l10,
  h.r.ftm AS home_ftm_l10, h.r.oreb AS home_oreb_l10, h.r.dreb AS home_dreb_l10, h.r.ast AS home_ast_l10, h.r.tov AS home_tov_l10,
  h.r.stl AS home_stl_l10, h.r.blk AS home_blk_l10, h.r.pf AS home_pf_l10,
  a.r.pts AS away_pts_l10, a.r.fga AS away_fga_l10, a.r.fgm AS away_fgm_l10, a.r.fg3m AS away_fg3m_l10, a.r.fta AS away_fta_l10,
  a.r.ftm AS away_ftm_l10, a.r.oreb AS away_oreb_l10, a.r.dreb AS away_dreb_l10, a.r.ast AS away_ast_l10, a.r.tov AS away_tov_l10,
  a.r.stl AS away_stl_l10, a.r.blk AS away_blk_l10, a.r.pf AS away_pf_l10,
  CAST((f.game_date - h.r.gdate) - (f.game_date - a.r.gdate) AS INTEGER) AS rest_diff,
  venue.h AS home_venue_win_pct, venue.a AS away_venue_win_pct, coalesce(met.n, 0) AS h2h_games, met.share AS h2h_home_win_pct,
  lead.both_teams_led_5plus
FROM fx f LEFT JOIN home_last h USING (GAME_ID) LEFT JOIN away_last a USING (GAME_ID) LEFT JOIN venue USING (GAME_ID)
LEFT JOIN met USING (GAME_ID) LEFT JOIN lead USING (GAME_ID)
