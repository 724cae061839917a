-- One clean row per player per game with minutes as a number and starter and played flags.
SELECT DISTINCT GAME_ID, TEAM_ID, PLAYER_ID, regexp_replace(PLAYER_NAME, '^\s+|\s+$', '', 'g') AS PLAYER_NAME,
       coalesce(trim(START_POSITION), '') <> '' AS starter,
       MIN IS NOT NULL AS played,
       try_cast(split_part(trim(MIN), ':', 1) AS DOUBLE) + coalesce(try_cast(split_part(trim(MIN), ':', 2) AS DOUBLE), 0) / 60 AS minutes,
       PTS, REB, AST, PLUS_MINUS
FROM box_players
