-- Columns of the play-by-play with missing values, with totals.
WITH m AS (
SELECT 'GAME_ID' AS column_name, count(*) - count(GAME_ID) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'EVENTNUM' AS column_name, count(*) - count(EVENTNUM) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'EVENTMSGTYPE' AS column_name, count(*) - count(EVENTMSGTYPE) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'EVENTMSGACTIONTYPE' AS column_name, count(*) - count(EVENTMSGACTIONTYPE) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PERIOD' AS column_name, count(*) - count(PERIOD) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'WCTIMESTRING' AS column_name, count(*) - count(WCTIMESTRING) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PCTIMESTRING' AS column_name, count(*) - count(PCTIMESTRING) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'HOMEDESCRIPTION' AS column_name, count(*) - count(HOMEDESCRIPTION) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'NEUTRALDESCRIPTION' AS column_name, count(*) - count(NEUTRALDESCRIPTION) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'VISITORDESCRIPTION' AS column_name, count(*) - count(VISITORDESCRIPTION) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'SCORE' AS column_name, count(*) - count(SCORE) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'VISITORSCORE' AS column_name, count(*) - count(VISITORSCORE) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'SCOREMARGIN' AS column_name, count(*) - count(SCOREMARGIN) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER1_ID' AS column_name, count(*) - count(PLAYER1_ID) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER1_NAME' AS column_name, count(*) - count(PLAYER1_NAME) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER1_TEAM_ID' AS column_name, count(*) - count(PLAYER1_TEAM_ID) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER2_ID' AS column_name, count(*) - count(PLAYER2_ID) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER2_NAME' AS column_name, count(*) - count(PLAYER2_NAME) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PLAYER2_TEAM_ID' AS column_name, count(*) - count(PLAYER2_TEAM_ID) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'PERSON1TYPE' AS column_name, count(*) - count(PERSON1TYPE) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'VIDEO_AVAILABLE_FLAG' AS column_name, count(*) - count(VIDEO_AVAILABLE_FLAG) AS missing, count(*) AS n FROM plays
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) - count(ingested_at) AS missing, count(*) AS n FROM plays
)
SELECT column_name, CAST(missing AS BIGINT) AS missing, 100.0 * missing / n AS missing_pct,
       CAST(sum(missing) OVER () AS BIGINT) AS total_missing, CAST(count(*) OVER () AS INTEGER) AS columns_affected
FROM m WHERE missing > 0
