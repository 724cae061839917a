-- Each model's log loss beside the market's on the same games, and the profit of its value bets.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                               ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), s AS (
  SELECT GAME_ID,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
         - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS diff
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lab AS (
  SELECT GAME_ID, CAST(max(diff) >= 5 AND abs(min(diff)) >= 5 AS INTEGER) AS y FROM s GROUP BY GAME_ID
), pl AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, GAME_ID ORDER BY predicted_at DESC, prediction_id DESC) AS rn_ FROM prediction_log
), priced AS (
  SELECT pl.model_name, pl.y_prob AS p, lab.y, o.yes_odds AS yo, o.no_odds AS no_,
         row_number() OVER (PARTITION BY pl.prediction_id ORDER BY o.quoted_at DESC, o.quote_id DESC) AS nth
  FROM pl JOIN lab ON pl.GAME_ID = lab.GAME_ID
  JOIN odds o ON o.GAME_ID = pl.GAME_ID AND NOT o.in_play AND o.quoted_at <= pl.predicted_at
  WHERE rn_ = 1 AND NOT isnan(y_prob) AND y_pred IS NOT NULL AND yes_odds IS NOT NULL AND no_odds IS NOT NULL
), q AS (
  SELECT *, CASE WHEN yo < 0 THEN -yo / (100.0 - yo) ELSE 100 / (100.0 + yo) END AS iy,
            CASE WHEN no_ < 0 THEN -no_ / (100.0 - no_) ELSE 100 / (100.0 + no_) END AS ino
  FROM priced WHERE nth = 1
), bets AS (
  SELECT *, iy / (iy + ino) AS m,
    CASE WHEN p > iy THEN CASE WHEN y = 0 THEN -100.0 WHEN yo < 0 THEN 10000.0 / -yo ELSE yo END END AS on_yes,
    CASE WHEN 1 - p > ino THEN CASE WHEN y = 1 THEN -100.0 WHEN no_ < 0 THEN 10000.0 / -no_ ELSE no_ END END AS on_no,
    least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS pc
  FROM q
)
SELECT model_name, count(*) AS games,
       CASE WHEN min(y) < max(y) THEN avg(-ln(CASE WHEN y = 1 THEN pc ELSE 1 - pc END)) END AS model_log_loss,
       CASE WHEN min(y) < max(y) THEN avg(-ln(CASE WHEN y = 1 THEN m ELSE 1 - m END)) END AS market_log_loss,
       count(on_yes) + count(on_no) AS value_bets,
       CAST(sum(coalesce(on_yes, 0) + coalesce(on_no, 0)) AS DOUBLE) AS value_profit
FROM bets GROUP BY model_name
