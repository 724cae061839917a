-- Counts of the morning run after the latest regular-season date.
WITH a AS (SELECT CAST((SELECT max(CAST(GAME_DATE AS DATE)) + 1 FROM game_logs WHERE substr(SEASON_ID, 1, 1) = '2') AS DATE) AS d)
, listed AS (
  SELECT DISTINCT g.GAME_ID, CAST(g.GAME_DATE AS DATE) = a.d AS today FROM game_logs g, a
  WHERE g.SEASON_ID = '2' || CAST((CASE WHEN month(a.d) >= 10 THEN year(a.d) ELSE year(a.d) - 1 END) AS VARCHAR) AND CAST(g.GAME_DATE AS DATE) IN (a.d - 1, a.d)
)
SELECT (SELECT d FROM a) AS run_date,
  CAST(count(DISTINCT GAME_ID) FILTER (WHERE NOT today) AS BIGINT) AS games_updated,
  CAST(count(DISTINCT GAME_ID) FILTER (WHERE NOT today AND GAME_ID IN (SELECT GAME_ID FROM plays)
                                       AND GAME_ID IN (SELECT GAME_ID FROM box_players)) AS BIGINT) AS games_saved,
  CAST(count(DISTINCT GAME_ID) FILTER (WHERE NOT today) AS BIGINT) AS yesterday_games,
  CAST(count(DISTINCT GAME_ID) FILTER (WHERE today) AS BIGINT) AS today_games
FROM listed
