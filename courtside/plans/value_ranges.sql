-- Minimum, maximum, mean and sample spread of every numeric league-list column.
(WITH v AS (SELECT CAST(TEAM_ID AS DOUBLE) AS x FROM game_logs) SELECT 'TEAM_ID' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(MIN) THEN CAST(MIN AS DOUBLE) END AS x FROM game_logs) SELECT 'MIN' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PTS) THEN CAST(PTS AS DOUBLE) END AS x FROM game_logs) SELECT 'PTS' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGM) THEN CAST(FGM AS DOUBLE) END AS x FROM game_logs) SELECT 'FGM' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FGA) THEN CAST(FGA AS DOUBLE) END AS x FROM game_logs) SELECT 'FGA' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3M) THEN CAST(FG3M AS DOUBLE) END AS x FROM game_logs) SELECT 'FG3M' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3A) THEN CAST(FG3A AS DOUBLE) END AS x FROM game_logs) SELECT 'FG3A' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTM) THEN CAST(FTM AS DOUBLE) END AS x FROM game_logs) SELECT 'FTM' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FTA) THEN CAST(FTA AS DOUBLE) END AS x FROM game_logs) SELECT 'FTA' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(OREB) THEN CAST(OREB AS DOUBLE) END AS x FROM game_logs) SELECT 'OREB' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(DREB) THEN CAST(DREB AS DOUBLE) END AS x FROM game_logs) SELECT 'DREB' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(AST) THEN CAST(AST AS DOUBLE) END AS x FROM game_logs) SELECT 'AST' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(STL) THEN CAST(STL AS DOUBLE) END AS x FROM game_logs) SELECT 'STL' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(BLK) THEN CAST(BLK AS DOUBLE) END AS x FROM game_logs) SELECT 'BLK' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(TOV) THEN CAST(TOV AS DOUBLE) END AS x FROM game_logs) SELECT 'TOV' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PF) THEN CAST(PF AS DOUBLE) END AS x FROM game_logs) SELECT 'PF' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(REB) THEN CAST(REB AS DOUBLE) END AS x FROM game_logs) SELECT 'REB' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG_PCT) THEN CAST(FG_PCT AS DOUBLE) END AS x FROM game_logs) SELECT 'FG_PCT' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FG3_PCT) THEN CAST(FG3_PCT AS DOUBLE) END AS x FROM game_logs) SELECT 'FG3_PCT' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(FT_PCT) THEN CAST(FT_PCT AS DOUBLE) END AS x FROM game_logs) SELECT 'FT_PCT' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
UNION ALL
(WITH v AS (SELECT CASE WHEN NOT isnan(PLUS_MINUS) THEN CAST(PLUS_MINUS AS DOUBLE) END AS x FROM game_logs) SELECT 'PLUS_MINUS' AS column_name, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std FROM v)
