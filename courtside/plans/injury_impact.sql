-- Per team and game: injured players and what they usually bring.
WITH b AS (
  SELECT DISTINCT b.PLAYER_ID, b.GAME_ID, b.TEAM_ID, b.COMMENT, b.PTS, b.PLUS_MINUS, b.MIN IS NOT NULL AS played, d.game_date,
         CAST(split_part(b.MIN, ':', 1) AS DOUBLE) + CAST(split_part(b.MIN, ':', 2) AS DOUBLE) / 60 AS minutes
  FROM box_players b LEFT JOIN (SELECT GAME_ID, max(CAST(GAME_DATE AS DATE)) AS game_date FROM game_logs GROUP BY GAME_ID) d
    ON b.GAME_ID = d.GAME_ID
), o AS (
  SELECT *, row_number() OVER (PARTITION BY PLAYER_ID ORDER BY game_date NULLS FIRST, GAME_ID) AS place FROM b
), p AS (
  SELECT *, row_number() OVER (PARTITION BY PLAYER_ID ORDER BY place) AS nth FROM o WHERE played
), f AS (
  SELECT o.PLAYER_ID, o.GAME_ID, any_value(o.TEAM_ID) AS TEAM_ID, any_value(o.COMMENT) AS COMMENT,
         any_value(o.game_date) AS game_date, any_value(o.played) AS played, count(p.nth) AS games_l10,
         avg(p.minutes) AS minutes_l10, avg(p.PTS) AS pts_l10, avg(p.PLUS_MINUS) AS plus_minus_l10
  FROM (SELECT o.*, (SELECT count(*) FROM p WHERE p.PLAYER_ID = o.PLAYER_ID AND p.place <= o.place) AS so_far FROM o) o
  LEFT JOIN p ON p.PLAYER_ID = o.PLAYER_ID AND p.nth <= so_far AND p.nth > so_far - 10
  GROUP BY o.PLAYER_ID, o.GAME_ID
)
SELECT GAME_ID, TEAM_ID, count(*) FILTER (WHERE NOT played AND COMMENT ILIKE '%injury%') AS missing_players,
       coalesce(sum(minutes_l10) FILTER (WHERE NOT played AND COMMENT ILIKE '%injury%'), 0.0) AS missing_minutes,
       coalesce(sum(pts_l10) FILTER (WHERE NOT played AND COMMENT ILIKE '%injury%'), 0.0) AS missing_points
FROM f GROUP BY GAME_ID, TEAM_ID
