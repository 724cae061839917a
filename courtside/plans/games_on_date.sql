-- Regular-season games of the run date's season dated on the run date (the latest regular-season date).
WITH a AS (SELECT (SELECT max(CAST(GAME_DATE AS DATE)) FROM game_logs WHERE substr(SEASON_ID, 1, 1) = '2') AS d)
SELECT DISTINCT g.GAME_ID, CAST(g.GAME_DATE AS DATE) AS GAME_DATE
FROM game_logs g, a
WHERE g.SEASON_ID = '2' || CAST((CASE WHEN month(a.d) >= 10 THEN year(a.d) ELSE year(a.d) - 1 END) AS VARCHAR) AND CAST(g.GAME_DATE AS DATE) = a.d
