-- One row per regular-season game: the earliest fetched row, ties by team id.
SELECT GAME_ID, CAST(GAME_DATE AS DATE) AS GAME_DATE, SEASON_ID, TEAM_ID, MATCHUP FROM (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY fetched_at, TEAM_ID, GAME_DATE, SEASON_ID, MATCHUP) AS rn
  FROM game_logs WHERE substr(SEASON_ID, 1, 1) = '2'
) WHERE rn = 1
