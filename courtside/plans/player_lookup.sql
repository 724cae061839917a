-- Play-by-play player names resolved to the smallest matching player id, ignoring spacing and case.
WITH n AS (SELECT DISTINCT PLAYER1_NAME FROM plays WHERE PLAYER1_NAME IS NOT NULL),
p AS (
  SELECT lower(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k,
         min(id) AS player_id, count(*) AS matches
  FROM players GROUP BY 1
)
SELECT n.PLAYER1_NAME, p.player_id, CAST(coalesce(p.matches, 0) AS BIGINT) AS matches
FROM n LEFT JOIN p ON p.k = lower(regexp_replace(regexp_replace(n.PLAYER1_NAME, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
