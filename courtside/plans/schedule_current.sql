-- One current row per scheduled game: the latest update, with the number of updates.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY updated_at DESC, GAME_DATE_EST DESC, GAME_STATUS_ID DESC) AS rn,
         count(*) OVER (PARTITION BY GAME_ID) AS versions
  FROM schedule
)
SELECT GAME_ID, CAST(substr(GAME_DATE_EST, 1, 10) AS DATE) AS game_date,
       CASE GAME_STATUS_ID WHEN 3 THEN 'final' WHEN 2 THEN 'postponed' WHEN 1 THEN 'scheduled' END AS status,
       HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, updated_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
