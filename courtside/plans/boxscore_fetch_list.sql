-- Listed games whose play-by-play fetch did not fail.
WITH failed AS (
  SELECT GAME_ID FROM fetch_attempts WHERE resource = 'play_by_play'
  GROUP BY GAME_ID HAVING count(*) FILTER (WHERE status = 'ok') = 0
)
SELECT DISTINCT GAME_ID FROM game_logs WHERE GAME_ID NOT IN (SELECT GAME_ID FROM failed)
