-- Points of every finished game and side by feed, and whether the feeds agree.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                               ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID, EVENTNUM, PERIOD, PCTIMESTRING,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS h,
         coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS a
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), fin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY updated_at DESC) AS rn FROM schedule)
  WHERE rn = 1 AND GAME_STATUS_ID = 3
), sides AS (
  SELECT GAME_ID, HOME_TEAM_ID AS TEAM_ID, 1 AS is_home FROM fin UNION ALL SELECT GAME_ID, VISITOR_TEAM_ID, 0 FROM fin
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC) AS rn FROM game_logs) WHERE rn = 1
), e AS (SELECT GAME_ID, arg_max(h, EVENTNUM) AS h, arg_max(a, EVENTNUM) AS a FROM s GROUP BY GAME_ID
), b AS (
  SELECT GAME_ID, TEAM_ID, sum(PTS) AS box_pts FROM (SELECT DISTINCT GAME_ID, TEAM_ID, PLAYER_ID, PTS FROM box_players) GROUP BY GAME_ID, TEAM_ID
), j AS (
  SELECT sides.*, l.PTS AS list_pts, CAST(CASE WHEN is_home = 1 THEN e.h ELSE e.a END AS DOUBLE) AS plays_pts, box_pts
  FROM sides LEFT JOIN l ON l.GAME_ID = sides.GAME_ID AND l.TEAM_ID = sides.TEAM_ID
  LEFT JOIN e ON e.GAME_ID = sides.GAME_ID LEFT JOIN b ON b.GAME_ID = sides.GAME_ID AND b.TEAM_ID = sides.TEAM_ID
), n AS (SELECT *, (list_pts IS NOT NULL)::INTEGER + (plays_pts IS NOT NULL)::INTEGER + (box_pts IS NOT NULL)::INTEGER AS sources FROM j)
SELECT GAME_ID, TEAM_ID, is_home, list_pts, plays_pts, box_pts, sources,
       CASE WHEN sources >= 2 THEN coalesce(list_pts = plays_pts, true) AND coalesce(plays_pts = box_pts, true) AND coalesce(list_pts = box_pts, true) END AS agrees
FROM n
