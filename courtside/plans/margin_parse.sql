-- Margin text to a number per play, never negated.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCOREMARGIN,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM ORDER BY ingested_at, SCOREMARGIN NULLS FIRST) AS rn
  FROM plays
), t AS (
  SELECT GAME_ID, EVENTNUM, SCOREMARGIN, string_split_regex(trim(SCOREMARGIN), '\s+') AS tok FROM ev WHERE rn = 1
)
SELECT GAME_ID, EVENTNUM,
       CAST(CASE WHEN SCOREMARGIN IS NULL OR len(tok) < 2 THEN 0
                 ELSE coalesce(try_cast(tok[len(tok)] AS INTEGER), 0) END AS INTEGER) AS margin
FROM t
