-- Rows repeating an earlier row exactly, per table.
WITH c AS (
SELECT 'game_logs' AS table_name, (SELECT count(*) FROM game_logs) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM game_logs)) AS d
UNION ALL
SELECT 'plays' AS table_name, (SELECT count(*) FROM plays) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS d
UNION ALL
SELECT 'schedule' AS table_name, (SELECT count(*) FROM schedule) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule)) AS d
UNION ALL
SELECT 'box_players' AS table_name, (SELECT count(*) FROM box_players) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM box_players)) AS d
)
SELECT table_name, CAST(r AS BIGINT) AS rows, CAST(r - d AS BIGINT) AS duplicates,
       CASE WHEN r = 0 THEN 0.0 ELSE 100.0 * (r - d) / r END AS duplicate_pct
FROM c
