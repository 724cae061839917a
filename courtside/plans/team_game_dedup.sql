-- One row per team per game: the latest fetched row, with season label and correction flag.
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
)
, distinct_rows AS (SELECT DISTINCT * FROM game_logs)
, versions AS (SELECT TEAM_ID, GAME_ID, count(*) AS n FROM distinct_rows GROUP BY TEAM_ID, GAME_ID)
SELECT tg.TEAM_ID, tg.GAME_ID, gdate AS GAME_DATE, sy || '-' || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') AS season, MATCHUP, WL, PTS, AST, TOV, PF,
       PLUS_MINUS, v.n > 1 AS is_corrected
FROM tg JOIN versions v ON tg.TEAM_ID = v.TEAM_ID AND tg.GAME_ID = v.GAME_ID
