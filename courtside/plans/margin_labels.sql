-- Labels from margin text alone: pseudo scores are running sums of the margin's parts.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCOREMARGIN,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM ORDER BY ingested_at, SCOREMARGIN NULLS FIRST) AS rn
  FROM plays
), t AS (
  SELECT GAME_ID, EVENTNUM, SCOREMARGIN, string_split_regex(trim(SCOREMARGIN), '\s+') AS tok FROM ev WHERE rn = 1
), m AS (
  SELECT GAME_ID, EVENTNUM,
         CASE WHEN SCOREMARGIN IS NULL OR len(tok) < 2 THEN 0
              ELSE coalesce(try_cast(tok[len(tok)] AS INTEGER), 0) END AS m
  FROM t
), d AS (
  SELECT GAME_ID, EVENTNUM,
         sum(greatest(m, 0)) OVER w - sum(greatest(-m, 0)) OVER w AS diff
  FROM m
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nz AS (
  SELECT GAME_ID, sign(diff) AS sg, lag(sign(diff)) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM) AS psg
  FROM d WHERE diff <> 0
), lc AS (
  SELECT GAME_ID, count(*) FILTER (WHERE psg IS NOT NULL AND sg <> psg) AS n FROM nz GROUP BY GAME_ID
), agg AS (
  SELECT GAME_ID, max(diff) AS hm, abs(min(diff)) AS am, stddev_pop(diff) AS vol FROM d GROUP BY GAME_ID
)
SELECT agg.GAME_ID AS game_id, (hm >= 5 AND am >= 5) AS both_teams_led_5plus,
       CAST(hm AS INTEGER) AS home_max_lead, CAST(am AS INTEGER) AS away_max_lead,
       CAST(coalesce(lc.n, 0) AS INTEGER) AS total_lead_changes, vol AS game_volatility_score
FROM agg LEFT JOIN lc ON agg.GAME_ID = lc.GAME_ID
