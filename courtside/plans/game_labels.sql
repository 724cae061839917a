-- Labels of every listed game from its play-by-play, threshold 5.
WITH ev AS (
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
), games AS (SELECT DISTINCT GAME_ID FROM game_logs)
SELECT g.GAME_ID AS game_id,
       (agg.hm >= 5 AND agg.am >= 5) AS both_teams_led_5plus,
       CAST(agg.hm AS INTEGER) AS home_max_lead,
       CAST(agg.am AS INTEGER) AS away_max_lead,
       CASE WHEN agg.GAME_ID IS NULL THEN NULL ELSE CAST(coalesce(lc.n, 0) AS INTEGER) END AS total_lead_changes,
       agg.vol AS game_volatility_score,
       5 AS threshold
FROM games g LEFT JOIN agg ON g.GAME_ID = agg.GAME_ID LEFT JOIN lc ON g.GAME_ID = lc.GAME_ID
