-- Final tracked state per game: latest event, filled score there, largest leads, distinct plays.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID, EVENTNUM,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS h,
         coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS a
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT GAME_ID AS game_id, max(EVENTNUM) AS last_eventnum,
       CAST(arg_max(h, EVENTNUM) AS INTEGER) AS home_score, CAST(arg_max(a, EVENTNUM) AS INTEGER) AS away_score,
       CAST(max(h - a) AS INTEGER) AS home_max_lead, CAST(abs(min(h - a)) AS INTEGER) AS away_max_lead,
       CAST(count(*) AS BIGINT) AS plays_seen
FROM s GROUP BY GAME_ID
