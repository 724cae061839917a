-- Column-by-column profile of the league list.
(SELECT 'SEASON_ID' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(SEASON_ID) AS BIGINT) AS missing, 100.0 * (count(*) - count(SEASON_ID)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(WITH v AS (SELECT CAST(TEAM_ID AS DOUBLE) AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'TEAM_ID' AS column_name, 'bigint' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(SELECT 'TEAM_ABBREVIATION' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(TEAM_ABBREVIATION) AS BIGINT) AS missing, 100.0 * (count(*) - count(TEAM_ABBREVIATION)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(SELECT 'TEAM_NAME' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(TEAM_NAME) AS BIGINT) AS missing, 100.0 * (count(*) - count(TEAM_NAME)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(SELECT 'GAME_ID' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(GAME_ID) AS BIGINT) AS missing, 100.0 * (count(*) - count(GAME_ID)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(SELECT 'GAME_DATE' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(GAME_DATE) AS BIGINT) AS missing, 100.0 * (count(*) - count(GAME_DATE)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(SELECT 'MATCHUP' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(MATCHUP) AS BIGINT) AS missing, 100.0 * (count(*) - count(MATCHUP)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(SELECT 'WL' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(WL) AS BIGINT) AS missing, 100.0 * (count(*) - count(WL)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(MIN) THEN CAST(MIN AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'MIN' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PTS) THEN CAST(PTS AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PTS' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGM) THEN CAST(FGM AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FGM' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGA) THEN CAST(FGA AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FGA' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3M) THEN CAST(FG3M AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG3M' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3A) THEN CAST(FG3A AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG3A' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTM) THEN CAST(FTM AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FTM' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTA) THEN CAST(FTA AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FTA' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(OREB) THEN CAST(OREB AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'OREB' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(DREB) THEN CAST(DREB AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'DREB' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(AST) THEN CAST(AST AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'AST' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(STL) THEN CAST(STL AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'STL' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(BLK) THEN CAST(BLK AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'BLK' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(TOV) THEN CAST(TOV AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'TOV' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PF) THEN CAST(PF AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PF' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(REB) THEN CAST(REB AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'REB' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG_PCT) THEN CAST(FG_PCT AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG_PCT' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3_PCT) THEN CAST(FG3_PCT AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FG3_PCT' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FT_PCT) THEN CAST(FT_PCT AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'FT_PCT' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PLUS_MINUS) THEN CAST(PLUS_MINUS AS DOUBLE) END AS x FROM game_logs),
 s AS (SELECT count(*) AS n, count(*) - count(x) AS m, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_samp(x) AS sd,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s),
 o AS (SELECT count(*) AS outliers FROM v, b WHERE v.x < b.lower OR v.x > b.upper)
 SELECT 'PLUS_MINUS' AS column_name, 'double' AS data_type, CAST(n AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(m AS BIGINT) AS missing, 100.0 * m / n AS missing_pct, lo AS min, hi AS max, mu AS mean, sd AS std, lower, upper, CAST(outliers AS BIGINT) AS outliers, 100.0 * outliers / n AS outlier_pct FROM b, o)
UNION ALL
(SELECT 'fetched_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) AS BIGINT) AS dataset_rows, 29 AS dataset_columns, CAST(count(*) - count(fetched_at) AS BIGINT) AS missing, 100.0 * (count(*) - count(fetched_at)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(NULL AS BIGINT) AS outliers, CAST(NULL AS DOUBLE) AS outlier_pct FROM game_logs)
