-- Every stored play of the ten smallest game ids of the league list.
WITH s AS (SELECT DISTINCT GAME_ID FROM game_logs ORDER BY GAME_ID LIMIT 10)
SELECT p.GAME_ID, p.EVENTNUM, p.SCORE, p.VISITORSCORE, p.ingested_at FROM plays p SEMI JOIN s ON p.GAME_ID = s.GAME_ID
