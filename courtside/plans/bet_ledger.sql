-- Every confident prediction settled at the market price, with each model's running profit.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                               ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID, EVENTNUM, PERIOD, PCTIMESTRING,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS h,
         coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS a
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lab AS (
  SELECT GAME_ID, max(h - a) >= 5 AND min(h - a) <= -5 AS lbl FROM s GROUP BY GAME_ID
), pl AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, GAME_ID ORDER BY predicted_at DESC, prediction_id DESC) AS rn_ FROM prediction_log
), bets AS (
  SELECT pl.*, y_pred = CAST(lbl AS INTEGER) AS won FROM pl JOIN lab ON pl.GAME_ID = lab.GAME_ID
  WHERE rn_ = 1 AND y_prob > 0.6 AND NOT isnan(y_prob) AND y_pred IS NOT NULL
), q AS (SELECT * FROM odds WHERE NOT in_play AND yes_odds IS NOT NULL), priced AS (
  SELECT *,
    coalesce((SELECT yes_odds FROM q WHERE q.GAME_ID = bets.GAME_ID AND quoted_at <= predicted_at
              ORDER BY quoted_at DESC, quote_id DESC LIMIT 1), -110) AS odds_taken,
    (SELECT yes_odds FROM q WHERE q.GAME_ID = bets.GAME_ID ORDER BY quoted_at DESC, quote_id DESC LIMIT 1) AS closing_odds
  FROM bets
), settled AS (
  SELECT *, CAST(CASE WHEN NOT won THEN -100.0 WHEN odds_taken < 0 THEN 10000.0 / abs(odds_taken) ELSE odds_taken END AS DOUBLE) AS profit
  FROM priced
)
SELECT model_name, GAME_ID, prediction_id, predicted_at, odds_taken, closing_odds, won, profit,
       sum(profit) OVER (PARTITION BY model_name ORDER BY predicted_at, prediction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_profit
FROM settled
