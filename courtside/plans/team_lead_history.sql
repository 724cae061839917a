-- Rolling lead-change frequency, average largest lead and comeback rate per team.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
), tg AS (
  SELECT a.*, CAST(a.GAME_DATE AS DATE) AS gdate,
         CASE WHEN month(CAST(a.GAME_DATE AS DATE)) >= 10 THEN year(CAST(a.GAME_DATE AS DATE))
              ELSE year(CAST(a.GAME_DATE AS DATE)) - 1 END AS sy,
         o.TEAM_ID AS opp_team_id, o.DREB AS DREB_OPP, o.PTS AS PTS_OPP
  FROM tg0 a LEFT JOIN tg0 o ON a.GAME_ID = o.GAME_ID AND a.TEAM_ID <> o.TEAM_ID
), ev AS (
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
, j AS (
  SELECT tg.*, lab.chg,
         CASE WHEN coalesce(MATCHUP, '') LIKE '%@%' THEN lab.am ELSE lab.hm END AS own,
         CASE WHEN coalesce(MATCHUP, '') LIKE '%@%' THEN lab.hm ELSE lab.am END AS opp
  FROM tg LEFT JOIN lab ON tg.GAME_ID = lab.GAME_ID
)
SELECT TEAM_ID, GAME_ID,
  avg(chg) OVER t10 AS lead_change_freq,
  avg(own) OVER t10 AS avg_largest_lead,
  avg(CASE WHEN WL = 'W' AND opp >= 5 THEN 1.0 ELSE 0.0 END) OVER t10 AS comeback_rate
FROM j
WINDOW t10 AS (PARTITION BY TEAM_ID, sy ORDER BY gdate, GAME_ID ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
