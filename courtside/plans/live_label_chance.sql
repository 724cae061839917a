-- Minute by minute, the share of earlier games in the same state whose label was true.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                               ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST, PERIOD, PCTIMESTRING) AS rn
  FROM plays
), d AS (
  SELECT GAME_ID, EVENTNUM,
         720 * PERIOD - 60 * CAST(split_part(PCTIMESTRING, ':', 1) AS INTEGER) - CAST(split_part(PCTIMESTRING, ':', 2) AS INTEGER) AS elapsed,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
         - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS diff
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), games AS (
  SELECT d.GAME_ID, max(diff) >= 5 AND abs(min(diff)) >= 5 AS label, any_value(day) AS day
  FROM d JOIN (SELECT GAME_ID, max(CAST(GAME_DATE AS DATE)) AS day FROM game_logs GROUP BY GAME_ID) g ON d.GAME_ID = g.GAME_ID
  GROUP BY d.GAME_ID
), states AS (
  SELECT g.GAME_ID, g.label, g.day, CAST(m.minute AS INTEGER) AS minute, coalesce(arg_max(diff, EVENTNUM), 0) AS diff,
         coalesce(max(diff) >= 5, FALSE) AS home_led, coalesce(min(diff) <= -5, FALSE) AS away_led
  FROM games g CROSS JOIN range(1, 49) m(minute) LEFT JOIN d ON d.GAME_ID = g.GAME_ID AND d.elapsed <= 60 * m.minute
  GROUP BY ALL
), counted AS (
  SELECT *, count(*) OVER w AS n, count(*) FILTER (WHERE label) OVER w AS positive
  FROM states
  WINDOW w AS (PARTITION BY minute, diff, home_led, away_led ORDER BY day
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT GAME_ID, minute, diff, home_led, away_led, n AS past_games, CASE WHEN n > 0 THEN positive / n END AS chance
FROM counted
