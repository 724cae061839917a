-- The model with the highest ROC AUC; nulls last, ties to the first name.
WITH ev AS (
  SELECT GAME_ID, EVENTNUM, SCORE, VISITORSCORE,
         row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
                            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST) AS rn
  FROM plays
), d AS (
  SELECT GAME_ID, EVENTNUM,
         coalesce(last_value(try_cast(trim(SCORE) AS INTEGER) IGNORE NULLS) OVER w, 0)
       - coalesce(last_value(try_cast(trim(VISITORSCORE) AS INTEGER) IGNORE NULLS) OVER w, 0) AS diff
  FROM ev WHERE rn = 1
  WINDOW w AS (PARTITION BY GAME_ID ORDER BY EVENTNUM ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nz AS (
  SELECT GAME_ID, sign(diff) AS sg, lag(sign(diff)) OVER (PARTITION BY GAME_ID ORDER BY EVENTNUM) AS psg
  FROM d WHERE diff <> 0
), lc AS (
  SELECT GAME_ID, count(*) FILTER (WHERE psg IS NOT NULL AND sg <> psg) AS n FROM nz GROUP BY GAME_ID
), agg AS (
  SELECT GAME_ID, max(diff) AS hm, abs(min(diff)) AS am, stddev_pop(diff) AS vol FROM d GROUP BY GAME_ID
), lab AS (
  SELECT agg.GAME_ID, (hm >= 5 AND am >= 5) AS lbl, hm, am, coalesce(lc.n, 0) AS chg, vol
  FROM agg LEFT JOIN lc ON agg.GAME_ID = lc.GAME_ID
), pl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, GAME_ID ORDER BY predicted_at DESC, prediction_id DESC) AS rn_
    FROM prediction_log) WHERE rn_ = 1
), sc AS (
  SELECT pl.model_name, pl.GAME_ID, y_prob, y_pred, CAST(lab.lbl AS INTEGER) AS y_true
  FROM pl JOIN lab ON pl.GAME_ID = lab.GAME_ID
  WHERE y_prob IS NOT NULL AND NOT isnan(y_prob) AND y_pred IS NOT NULL
), cm AS (
  SELECT model_name,
    count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn, count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
    count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM sc GROUP BY model_name
), met AS (
  SELECT *,
    CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity
  FROM cm
), auc AS (
  SELECT m.model_name,
    (SELECT sum(CASE WHEN p.y_prob > n.y_prob THEN 1.0 WHEN p.y_prob = n.y_prob THEN 0.5 ELSE 0.0 END)
       FROM sc p JOIN sc n ON p.model_name = n.model_name AND p.y_true = 1 AND n.y_true = 0
       WHERE p.model_name = m.model_name) AS num,
    count(*) FILTER (WHERE y_true = 1) AS positives, count(*) FILTER (WHERE y_true = 0) AS negatives
  FROM sc m GROUP BY m.model_name
), auc2 AS (
  SELECT model_name, CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS roc_auc,
         CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
  FROM auc
)
SELECT auc2.model_name, 'roc_auc' AS metric, roc_auc AS value FROM auc2
ORDER BY roc_auc DESC NULLS LAST, auc2.model_name LIMIT 1
