-- Twenty equal-width bins per label measure over games with plays.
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
, long AS (
  SELECT 'home_max_lead' AS measure, CAST(hm AS DOUBLE) AS x FROM lab
  UNION ALL SELECT 'away_max_lead', CAST(am AS DOUBLE) FROM lab
  UNION ALL SELECT 'total_lead_changes', CAST(chg AS DOUBLE) FROM lab
  UNION ALL SELECT 'game_volatility_score', vol FROM lab
), r0 AS (
  SELECT measure, min(x) AS lo0, max(x) AS hi0 FROM long WHERE x IS NOT NULL GROUP BY measure
), r AS (
  SELECT measure,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r0
), c AS (
  SELECT l.measure, least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) AS bin, count(*) AS n
  FROM long l JOIN r ON l.measure = r.measure WHERE x IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT measure, lo, hi, CAST(b AS INTEGER) AS bin FROM r, range(1, 21) t(b)
)
SELECT grid.measure, grid.bin,
       lo + (grid.bin - 1) * ((hi - lo) / 20) AS bin_low,
       lo + grid.bin * ((hi - lo) / 20) AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS games
FROM grid LEFT JOIN c ON grid.measure = c.measure AND grid.bin = c.bin
