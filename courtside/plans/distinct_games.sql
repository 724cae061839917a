-- Distinct game ids of the league list.
SELECT DISTINCT GAME_ID FROM game_logs
