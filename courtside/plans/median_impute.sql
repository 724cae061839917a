-- Training-season median fill of team-game stats.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
)
, m AS (SELECT median(OREB) AS m_OREB, median(DREB) AS m_DREB, median(TOV) AS m_TOV, median(PF) AS m_PF, median(PLUS_MINUS) AS m_PLUS_MINUS, median(FG3A) AS m_FG3A, median(FG3_PCT) AS m_FG3_PCT FROM tg0 WHERE CAST(GAME_DATE AS DATE) < DATE '2023-10-01')
SELECT t.TEAM_ID, t.GAME_ID, coalesce(t.OREB, m_OREB) AS OREB, coalesce(t.DREB, m_DREB) AS DREB, coalesce(t.TOV, m_TOV) AS TOV, coalesce(t.PF, m_PF) AS PF, coalesce(t.PLUS_MINUS, m_PLUS_MINUS) AS PLUS_MINUS, coalesce(t.FG3A, m_FG3A) AS FG3A, coalesce(t.FG3_PCT, m_FG3_PCT) AS FG3_PCT
FROM tg0 t, m
