-- Every team's games per season in order, with the record after each.
WITH tg AS (
  SELECT *, CAST(GAME_DATE AS DATE) AS d,
         year(CAST(GAME_DATE AS DATE)) - (month(CAST(GAME_DATE AS DATE)) < 10)::INTEGER AS sy
  FROM (SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
        FROM game_logs) WHERE rn_ = 1
), g AS (SELECT *, sy || '-' || lpad(CAST((sy + 1) % 100 AS VARCHAR), 2, '0') AS season FROM tg)
SELECT TEAM_ID, season, CAST(count(*) OVER w AS INTEGER) AS game_number, GAME_ID, d AS GAME_DATE, MATCHUP, WL, PTS, PLUS_MINUS,
       count(*) FILTER (WHERE WL = 'W') OVER w AS wins, count(*) FILTER (WHERE WL = 'L') OVER w AS losses
FROM g WINDOW w AS (PARTITION BY TEAM_ID, season ORDER BY d, GAME_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
