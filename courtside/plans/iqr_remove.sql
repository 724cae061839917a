-- Team-games inside training interquartile fences of points, margin and turnovers, fitted in turn.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
)
, f0 AS (SELECT * FROM tg0 WHERE CAST(GAME_DATE AS DATE) < DATE '2023-10-01')
, b1 AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (SELECT quantile_cont(PTS, 0.25) AS q1, quantile_cont(PTS, 0.75) AS q3 FROM f0 WHERE PTS IS NOT NULL))
, f1 AS (SELECT f0.* FROM f0, b1 WHERE PTS IS NOT NULL AND PTS BETWEEN lo AND hi)
, b2 AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (SELECT quantile_cont(PLUS_MINUS, 0.25) AS q1, quantile_cont(PLUS_MINUS, 0.75) AS q3 FROM f1 WHERE PLUS_MINUS IS NOT NULL))
, f2 AS (SELECT f1.* FROM f1, b2 WHERE PLUS_MINUS IS NOT NULL AND PLUS_MINUS BETWEEN lo AND hi)
, b3 AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (SELECT quantile_cont(TOV, 0.25) AS q1, quantile_cont(TOV, 0.75) AS q3 FROM f2 WHERE TOV IS NOT NULL))
SELECT t.TEAM_ID, t.GAME_ID, t.PTS, t.PLUS_MINUS, t.TOV FROM tg0 t, b1, b2, b3
WHERE t.PTS BETWEEN b1.lo AND b1.hi AND t.PLUS_MINUS BETWEEN b2.lo AND b2.hi AND t.TOV BETWEEN b3.lo AND b3.hi
