-- Games whose play-by-play first landed more than one day after the game date (UTC).
WITH l AS (SELECT GAME_ID, min(ingested_at) AS first_landed FROM plays GROUP BY GAME_ID),
g AS (SELECT GAME_ID, min(CAST(GAME_DATE AS DATE)) AS game_date FROM game_logs GROUP BY GAME_ID)
SELECT l.GAME_ID, g.game_date, l.first_landed,
       CAST(date_diff('day', g.game_date, CAST(timezone('UTC', l.first_landed) AS DATE)) AS INTEGER) AS days_late
FROM l JOIN g ON l.GAME_ID = g.GAME_ID
WHERE date_diff('day', g.game_date, CAST(timezone('UTC', l.first_landed) AS DATE)) > 1
