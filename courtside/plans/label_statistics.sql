-- Summary of the labels of all listed games; unlabelled games count in the total.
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
, games AS (SELECT DISTINCT GAME_ID FROM game_logs)
SELECT CAST(count(*) AS BIGINT) AS total_games,
       CAST(count(*) FILTER (WHERE lab.lbl) AS BIGINT) AS positive_games,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE lab.lbl) / count(*) END AS positive_rate,
       avg(lab.hm) AS avg_home_max_lead, avg(lab.am) AS avg_away_max_lead,
       avg(lab.chg) AS avg_lead_changes, avg(lab.vol) AS avg_volatility
FROM games g LEFT JOIN lab ON g.GAME_ID = lab.GAME_ID
