-- Possessions, pace, ratings and four factors per team-game; null stats read as 0.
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
), eff AS (
  SELECT *,
    coalesce(FGA, 0) - coalesce(OREB, 0) + coalesce(TOV, 0) + 0.44 * coalesce(FTA, 0) AS poss
  FROM tg
), eff2 AS (
  SELECT *,
    CASE WHEN coalesce(MIN, 0) <> 0 THEN poss / (MIN / 5) * 48 ELSE 0.0 END AS pace,
    CASE WHEN poss <> 0 THEN 100 * coalesce(PTS, 0) / poss ELSE 0.0 END AS offensive_rating,
    CASE WHEN opp_team_id IS NOT NULL AND poss <> 0 THEN 100 * coalesce(PTS_OPP, 0) / poss ELSE 0.0 END AS defensive_rating,
    CASE WHEN coalesce(FGA, 0) <> 0 THEN (coalesce(FGM, 0) + 0.5 * coalesce(FG3M, 0)) / coalesce(FGA, 0) ELSE 0.0 END AS efg_pct,
    CASE WHEN coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0) <> 0
         THEN coalesce(TOV, 0) / (coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0)) ELSE 0.0 END AS tov_pct,
    CASE WHEN opp_team_id IS NOT NULL AND coalesce(OREB, 0) + coalesce(DREB_OPP, 0) <> 0
         THEN coalesce(OREB, 0) / (coalesce(OREB, 0) + coalesce(DREB_OPP, 0)) ELSE 0.0 END AS orb_pct,
    CASE WHEN coalesce(FGA, 0) <> 0 THEN coalesce(FTM, 0) / coalesce(FGA, 0) ELSE 0.0 END AS ftr,
    CASE WHEN FGA > 0 THEN (FGM + 0.5 * FG3M) / FGA ELSE 0.0 END AS g_efg,
    CASE WHEN FGA + 0.44 * FTA + TOV > 0 THEN TOV / (FGA + 0.44 * FTA + TOV) ELSE 0.0 END AS g_tov,
    CASE WHEN OREB + DREB_OPP > 0 THEN OREB / (OREB + DREB_OPP) ELSE 0.0 END AS g_orb,
    CASE WHEN FGA > 0 THEN FTM / FGA ELSE 0.0 END AS g_ftr,
    CASE WHEN WL = 'W' THEN 1 WHEN WL = 'L' THEN -1 ELSE 0 END AS sgn
  FROM eff
)
SELECT TEAM_ID, GAME_ID, poss AS possessions, pace, offensive_rating, defensive_rating, efg_pct, tov_pct, orb_pct, ftr
FROM eff2
