-- Per game: longest unanswered runs, first lead of 5 or more, and when both sides had one.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                               ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID, EVENTNUM, PERIOD, PCTIMESTRING,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS h,
         coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS a
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT *, greatest(h - lag(h, 1, 0) OVER w, 0) AS hp, greatest(a - lag(a, 1, 0) OVER w, 0) AS ap
  FROM s WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM)
), k AS (
  SELECT *, count(*) FILTER (WHERE ap > 0) OVER w AS after_away, count(*) FILTER (WHERE hp > 0) OVER w AS after_home
  FROM g WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), hr AS (
  SELECT GAME_ID, max(r) AS r FROM (SELECT GAME_ID, sum(CASE WHEN ap = 0 THEN hp ELSE 0 END) AS r FROM k GROUP BY GAME_ID, after_away) GROUP BY GAME_ID
), ar AS (
  SELECT GAME_ID, max(r) AS r FROM (SELECT GAME_ID, sum(CASE WHEN hp = 0 THEN ap ELSE 0 END) AS r FROM k GROUP BY GAME_ID, after_home) GROUP BY GAME_ID
), l AS (
  SELECT GAME_ID, min(EVENTNUM) FILTER (WHERE h - a >= 5) AS hb, min(EVENTNUM) FILTER (WHERE a - h >= 5) AS ab FROM s GROUP BY GAME_ID
)
SELECT l.GAME_ID, CAST(hr.r AS INTEGER) AS home_run, CAST(ar.r AS INTEGER) AS away_run,
       CASE WHEN hb < ab OR (hb IS NOT NULL AND ab IS NULL) THEN 'home' WHEN ab IS NOT NULL THEN 'away' END AS first_big_lead,
       s.EVENTNUM AS both_eventnum, s.PERIOD AS both_period, s.PCTIMESTRING AS both_clock
FROM l JOIN hr ON hr.GAME_ID = l.GAME_ID JOIN ar ON ar.GAME_ID = l.GAME_ID
LEFT JOIN s ON s.GAME_ID = l.GAME_ID AND hb IS NOT NULL AND ab IS NOT NULL AND s.EVENTNUM = greatest(hb, ab)
