-- Team-game stats with nulls filled from the previous row in date, game, team order, then 0.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
)
SELECT TEAM_ID, GAME_ID, coalesce(last_value(OREB IGNORE NULLS) OVER w, 0.0) AS OREB, coalesce(last_value(DREB IGNORE NULLS) OVER w, 0.0) AS DREB, coalesce(last_value(TOV IGNORE NULLS) OVER w, 0.0) AS TOV, coalesce(last_value(PF IGNORE NULLS) OVER w, 0.0) AS PF, coalesce(last_value(PLUS_MINUS IGNORE NULLS) OVER w, 0.0) AS PLUS_MINUS, coalesce(last_value(FG3A IGNORE NULLS) OVER w, 0.0) AS FG3A, coalesce(last_value(FG3_PCT IGNORE NULLS) OVER w, 0.0) AS FG3_PCT
FROM tg0
WINDOW w AS (ORDER BY CAST(GAME_DATE AS DATE), GAME_ID, TEAM_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
