-- Per season: each team's record, point differential and place.
WITH tg AS (
  SELECT *, CAST(GAME_DATE AS DATE) AS d,
         year(CAST(GAME_DATE AS DATE)) - (month(CAST(GAME_DATE AS DATE)) < 10)::INTEGER AS sy
  FROM (SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
        FROM game_logs) WHERE rn_ = 1
), g AS (SELECT *, sy || '-' || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') AS season FROM tg), t AS (
  SELECT season, TEAM_ID, count(*) AS games, count(*) FILTER (WHERE WL = 'W') AS wins, count(*) FILTER (WHERE WL = 'L') AS losses,
         coalesce(sum(PLUS_MINUS), 0.0) AS point_diff
  FROM g WHERE SEASON_ID LIKE '2%' GROUP BY season, TEAM_ID
)
SELECT season, TEAM_ID, games, wins, losses, wins / games AS win_pct, point_diff,
       CAST(1 + (SELECT count(*) FROM t b WHERE b.season = t.season
                 AND (b.wins / b.games > t.wins / t.games
                      OR (b.wins / b.games = t.wins / t.games AND b.point_diff > t.point_diff))) AS INTEGER) AS league_rank
FROM t
