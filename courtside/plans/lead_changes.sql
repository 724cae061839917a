-- Lead changes and ties broken per game.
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
), p AS (
  SELECT GAME_ID, EVENTNUM, diff, lag(diff) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM) AS prev_diff FROM d
), nz AS (
  SELECT GAME_ID, prev_diff, sign(diff) AS sg,
         lag(sign(diff)) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM) AS psg
  FROM p WHERE diff <> 0
), games AS (SELECT DISTINCT GAME_ID FROM plays)
SELECT g.GAME_ID AS game_id,
       CAST(count(nz.sg) FILTER (WHERE nz.psg IS NOT NULL AND nz.sg <> nz.psg) AS INTEGER) AS total_lead_changes,
       CAST(count(nz.sg) FILTER (WHERE nz.psg IS NOT NULL AND nz.prev_diff = 0) AS INTEGER) AS ties_broken
FROM games g LEFT JOIN nz ON g.GAME_ID = nz.GAME_ID
GROUP BY g.GAME_ID
