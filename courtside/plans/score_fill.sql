-- Running home and away scores per play, gaps and bad text filled from the previous play.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID, EVENTNUM,
         CAST(coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS INTEGER) AS home_score,
         CAST(coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS INTEGER) AS away_score
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT GAME_ID, EVENTNUM, home_score, away_score, home_score - away_score AS diff FROM s
