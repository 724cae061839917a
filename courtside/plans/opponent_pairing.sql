-- Each team-game with the opponent's id, defensive rebounds and points.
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
SELECT TEAM_ID, GAME_ID, opp_team_id, DREB_OPP, PTS_OPP FROM tg
