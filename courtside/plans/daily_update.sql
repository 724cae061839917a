-- Games of the morning run after the latest regular-season date: yesterday's listed games with plays and box scores, labelled.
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
), lab AS (
  SELECT agg.GAME_ID, (hm >= 5 AND am >= 5) AS lbl, hm, am, coalesce(lc.n, 0) AS chg, vol
  FROM agg LEFT JOIN lc ON agg.GAME_ID = lc.GAME_ID
)
, a AS (SELECT CAST((SELECT max(CAST(GAME_DATE AS DATE)) + 1 FROM game_logs WHERE substr(SEASON_ID, 1, 1) = '2') AS DATE) AS d)
, listed AS (
  SELECT DISTINCT g.GAME_ID, CAST(g.GAME_DATE AS DATE) AS game_date FROM game_logs g, a
  WHERE g.SEASON_ID = '2' || CAST((CASE WHEN month(a.d) >= 10 THEN year(a.d) ELSE year(a.d) - 1 END) AS VARCHAR) AND CAST(g.GAME_DATE AS DATE) = a.d - 1
)
SELECT l.GAME_ID AS game_id, l.game_date, lab.lbl AS both_teams_led_5plus, CAST(hm AS INTEGER) AS home_max_lead,
       CAST(am AS INTEGER) AS away_max_lead, CAST(chg AS INTEGER) AS total_lead_changes, vol AS game_volatility_score,
       5 AS threshold
FROM listed l JOIN lab ON l.GAME_ID = lab.GAME_ID
WHERE l.GAME_ID IN (SELECT GAME_ID FROM box_players)
