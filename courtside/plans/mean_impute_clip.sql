-- Training-season mean fill then interquartile clipping of team-game stats.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
)
, m AS (SELECT avg(PTS) AS m_PTS, avg(OREB) AS m_OREB, avg(DREB) AS m_DREB, avg(TOV) AS m_TOV, avg(PF) AS m_PF, avg(PLUS_MINUS) AS m_PLUS_MINUS, avg(FG3A) AS m_FG3A, avg(FG3_PCT) AS m_FG3_PCT FROM tg0 WHERE CAST(GAME_DATE AS DATE) < DATE '2023-10-01')
, f AS (SELECT quantile_cont(coalesce(PTS, m_PTS), 0.25) AS q1_PTS, quantile_cont(coalesce(PTS, m_PTS), 0.75) AS q3_PTS, quantile_cont(coalesce(OREB, m_OREB), 0.25) AS q1_OREB, quantile_cont(coalesce(OREB, m_OREB), 0.75) AS q3_OREB, quantile_cont(coalesce(DREB, m_DREB), 0.25) AS q1_DREB, quantile_cont(coalesce(DREB, m_DREB), 0.75) AS q3_DREB, quantile_cont(coalesce(TOV, m_TOV), 0.25) AS q1_TOV, quantile_cont(coalesce(TOV, m_TOV), 0.75) AS q3_TOV, quantile_cont(coalesce(PF, m_PF), 0.25) AS q1_PF, quantile_cont(coalesce(PF, m_PF), 0.75) AS q3_PF, quantile_cont(coalesce(PLUS_MINUS, m_PLUS_MINUS), 0.25) AS q1_PLUS_MINUS, quantile_cont(coalesce(PLUS_MINUS, m_PLUS_MINUS), 0.75) AS q3_PLUS_MINUS, quantile_cont(coalesce(FG3A, m_FG3A), 0.25) AS q1_FG3A, quantile_cont(coalesce(FG3A, m_FG3A), 0.75) AS q3_FG3A, quantile_cont(coalesce(FG3_PCT, m_FG3_PCT), 0.25) AS q1_FG3_PCT, quantile_cont(coalesce(FG3_PCT, m_FG3_PCT), 0.75) AS q3_FG3_PCT FROM tg0, m WHERE CAST(GAME_DATE AS DATE) < DATE '2023-10-01')
SELECT t.TEAM_ID, t.GAME_ID, CASE WHEN coalesce(t.PTS, m_PTS) < (q1_PTS - 1.5 * (q3_PTS - q1_PTS)) THEN (q1_PTS - 1.5 * (q3_PTS - q1_PTS)) WHEN coalesce(t.PTS, m_PTS) > (q3_PTS + 1.5 * (q3_PTS - q1_PTS)) THEN (q3_PTS + 1.5 * (q3_PTS - q1_PTS)) ELSE coalesce(t.PTS, m_PTS) END AS PTS, CASE WHEN coalesce(t.OREB, m_OREB) < (q1_OREB - 1.5 * (q3_OREB - q1_OREB)) THEN (q1_OREB - 1.5 * (q3_OREB - q1_OREB)) WHEN coalesce(t.OREB, m_OREB) > (q3_OREB + 1.5 * (q3_OREB - q1_OREB)) THEN (q3_OREB + 1.5 * (q3_OREB - q1_OREB)) ELSE coalesce(t.OREB, m_OREB) END AS OREB, CASE WHEN coalesce(t.DREB, m_DREB) < (q1_DREB - 1.5 * (q3_DREB - q1_DREB)) THEN (q1_DREB - 1.5 * (q3_DREB - q1_DREB)) WHEN coalesce(t.DREB, m_DREB) > (q3_DREB + 1.5 * (q3_DREB - q1_DREB)) THEN (q3_DREB + 1.5 * (q3_DREB - q1_DREB)) ELSE coalesce(t.DREB, m_DREB) END AS DREB, CASE WHEN coalesce(t.TOV, m_TOV) < (q1_TOV - 1.5 * (q3_TOV - q1_TOV)) THEN (q1_TOV - 1.5 * (q3_TOV - q1_TOV)) WHEN coalesce(t.TOV, m_TOV) > (q3_TOV + 1.5 * (q3_TOV - q1_TOV)) THEN (q3_TOV + 1.5 * (q3_TOV - q1_TOV)) ELSE coalesce(t.TOV, m_TOV) END AS TOV, CASE WHEN coalesce(t.PF, m_PF) < (q1_PF - 1.5 * (q3_PF - q1_PF)) THEN (q1_PF - 1.5 * (q3_PF - q1_PF)) WHEN coalesce(t.PF, m_PF) > (q3_PF + 1.5 * (q3_PF - q1_PF)) THEN (q3_PF + 1.5 * (q3_PF - q1_PF)) ELSE coalesce(t.PF, m_PF) END AS PF, CASE WHEN coalesce(t.PLUS_MINUS, m_PLUS_MINUS) < (q1_PLUS_MINUS - 1.5 * (q3_PLUS_MINUS - q1_PLUS_MINUS)) THEN (q1_PLUS_MINUS - 1.5 * (q3_PLUS_MINUS - q1_PLUS_MINUS)) WHEN coalesce(t.PLUS_MINUS, m_PLUS_MINUS) > (q3_PLUS_MINUS + 1.5 * (q3_PLUS_MINUS - q1_PLUS_MINUS)) THEN (q3_PLUS_MINUS + 1.5 * (q3_PLUS_MINUS - q1_PLUS_MINUS)) ELSE coalesce(t.PLUS_MINUS, m_PLUS_MINUS) END AS PLUS_MINUS, CASE WHEN coalesce(t.FG3A, m_FG3A) < (q1_FG3A - 1.5 * (q3_FG3A - q1_FG3A)) THEN (q1_FG3A - 1.5 * (q3_FG3A - q1_FG3A)) WHEN coalesce(t.FG3A, m_FG3A) > (q3_FG3A + 1.5 * (q3_FG3A - q1_FG3A)) THEN (q3_FG3A + 1.5 * (q3_FG3A - q1_FG3A)) ELSE coalesce(t.FG3A, m_FG3A) END AS FG3A, CASE WHEN coalesce(t.FG3_PCT, m_FG3_PCT) < (q1_FG3_PCT - 1.5 * (q3_FG3_PCT - q1_FG3_PCT)) THEN (q1_FG3_PCT - 1.5 * (q3_FG3_PCT - q1_FG3_PCT)) WHEN coalesce(t.FG3_PCT, m_FG3_PCT) > (q3_FG3_PCT + 1.5 * (q3_FG3_PCT - q1_FG3_PCT)) THEN (q3_FG3_PCT + 1.5 * (q3_FG3_PCT - q1_FG3_PCT)) ELSE coalesce(t.FG3_PCT, m_FG3_PCT) END AS FG3_PCT
FROM tg0 t, m, f
