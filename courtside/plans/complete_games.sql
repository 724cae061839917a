-- Listed games with both plays and box scores, with their largest leads and label.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), d AS (
  SELECT GAME_ID,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
       - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS diff
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), agg AS (SELECT GAME_ID, max(diff) AS hm, abs(min(diff)) AS am FROM d GROUP BY GAME_ID)
SELECT g.GAME_ID, (hm >= 5 AND am >= 5) AS both_teams_led_5plus, CAST(hm AS INTEGER) AS home_max_lead,
       CAST(am AS INTEGER) AS away_max_lead
FROM (SELECT DISTINCT GAME_ID FROM game_logs) g
JOIN agg ON g.GAME_ID = agg.GAME_ID
WHERE g.GAME_ID IN (SELECT GAME_ID FROM box_players)
