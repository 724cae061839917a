-- Box-score numeric columns with values outside the interquartile fences.
SELECT * FROM (
(WITH v AS (SELECT CAST(TEAM_ID AS DOUBLE) AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'TEAM_ID' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CAST(PLAYER_ID AS DOUBLE) AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PLAYER_ID' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGM) THEN CAST(FGM AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FGM' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGA) THEN CAST(FGA AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FGA' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3M) THEN CAST(FG3M AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG3M' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3A) THEN CAST(FG3A AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG3A' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTM) THEN CAST(FTM AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FTM' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTA) THEN CAST(FTA AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FTA' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(REB) THEN CAST(REB AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'REB' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(AST) THEN CAST(AST AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'AST' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PTS) THEN CAST(PTS AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PTS' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PLUS_MINUS) THEN CAST(PLUS_MINUS AS DOUBLE) END AS x FROM box_players),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PLUS_MINUS' AS column_name, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM b, o)
) WHERE outliers > 0
