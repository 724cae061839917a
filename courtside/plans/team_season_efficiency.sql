-- Per team and season: record, point differential and mean per-game efficiency.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
), tg AS (
  SELECT a.*, CASE WHEN month(CAST(a.GAME_DATE AS DATE)) >= 10 THEN year(CAST(a.GAME_DATE AS DATE))
              ELSE year(CAST(a.GAME_DATE AS DATE)) - 1 END AS sy,
         o.TEAM_ID AS opp_team_id, o.DREB AS DREB_OPP, o.PTS AS PTS_OPP
  FROM tg0 a LEFT JOIN tg0 o ON a.GAME_ID = o.GAME_ID AND a.TEAM_ID <> o.TEAM_ID
), eff AS (
  SELECT *, coalesce(FGA, 0) - coalesce(OREB, 0) + coalesce(TOV, 0) + 0.44 * coalesce(FTA, 0) AS poss FROM tg
)
SELECT TEAM_ID, CAST(sy AS VARCHAR) || '-' || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') AS season,
  CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE WL = 'W') AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE WL = 'L') AS BIGINT) AS losses,
  sum(PLUS_MINUS) AS point_differential,
  avg(poss) AS avg_possessions,
  avg(CASE WHEN coalesce(MIN, 0) <> 0 THEN poss / (MIN / 5) * 48 ELSE 0.0 END) AS avg_pace,
  avg(CASE WHEN poss <> 0 THEN 100 * coalesce(PTS, 0) / poss ELSE 0.0 END) AS avg_offensive_rating,
  avg(CASE WHEN opp_team_id IS NOT NULL AND poss <> 0 THEN 100 * coalesce(PTS_OPP, 0) / poss ELSE 0.0 END) AS avg_defensive_rating,
  avg(CASE WHEN coalesce(FGA, 0) <> 0 THEN (coalesce(FGM, 0) + 0.5 * coalesce(FG3M, 0)) / coalesce(FGA, 0) ELSE 0.0 END) AS avg_efg_pct,
  avg(CASE WHEN coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0) <> 0
           THEN coalesce(TOV, 0) / (coalesce(FGA, 0) + 0.44 * coalesce(FTA, 0) + coalesce(TOV, 0)) ELSE 0.0 END) AS avg_tov_pct,
  avg(CASE WHEN opp_team_id IS NOT NULL AND coalesce(OREB, 0) + coalesce(DREB_OPP, 0) <> 0
           THEN coalesce(OREB, 0) / (coalesce(OREB, 0) + coalesce(DREB_OPP, 0)) ELSE 0.0 END) AS avg_orb_pct,
  avg(CASE WHEN coalesce(FGA, 0) <> 0 THEN coalesce(FTM, 0) / coalesce(FGA, 0) ELSE 0.0 END) AS avg_ftr
FROM eff GROUP BY TEAM_ID, sy
