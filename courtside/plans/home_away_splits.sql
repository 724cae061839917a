-- Per team and season: record and mean margin at home and away.
WITH tg AS (
  SELECT *, CAST(GAME_DATE AS DATE) AS d,
         year(CAST(GAME_DATE AS DATE)) - (month(CAST(GAME_DATE AS DATE)) < 10)::INTEGER AS sy
  FROM (SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
        FROM game_logs) WHERE rn_ = 1
), g AS (SELECT *, sy || '-' || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') AS season FROM tg)
SELECT season, TEAM_ID,
  count(*) FILTER (WHERE MATCHUP NOT LIKE '%@%') AS home_games, count(*) FILTER (WHERE MATCHUP NOT LIKE '%@%' AND WL = 'W') AS home_wins,
  count(*) FILTER (WHERE MATCHUP NOT LIKE '%@%' AND WL = 'L') AS home_losses,
  count(*) FILTER (WHERE MATCHUP NOT LIKE '%@%' AND WL = 'W') / nullif(count(*) FILTER (WHERE MATCHUP NOT LIKE '%@%'), 0) AS home_win_pct,
  avg(PLUS_MINUS) FILTER (WHERE MATCHUP NOT LIKE '%@%') AS home_margin,
  count(*) FILTER (WHERE MATCHUP LIKE '%@%') AS away_games, count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND WL = 'W') AS away_wins,
  count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND WL = 'L') AS away_losses,
  count(*) FILTER (WHERE MATCHUP LIKE '%@%' AND WL = 'W') / nullif(count(*) FILTER (WHERE MATCHUP LIKE '%@%'), 0) AS away_win_pct,
  avg(PLUS_MINUS) FILTER (WHERE MATCHUP LIKE '%@%') AS away_margin
FROM g WHERE SEASON_ID LIKE '2%' GROUP BY season, TEAM_ID
