-- One clean row per game event: earliest landing, integer scores and a bad-text flag.
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, EVENTNUM
            ORDER BY ingested_at, SCORE NULLS FIRST, VISITORSCORE NULLS FIRST, SCOREMARGIN NULLS FIRST,
                     EVENTMSGTYPE NULLS FIRST, EVENTMSGACTIONTYPE NULLS FIRST, PERIOD NULLS FIRST, WCTIMESTRING NULLS FIRST, PCTIMESTRING NULLS FIRST, HOMEDESCRIPTION NULLS FIRST, NEUTRALDESCRIPTION NULLS FIRST, VISITORDESCRIPTION NULLS FIRST, PLAYER1_ID NULLS FIRST, PLAYER1_NAME NULLS FIRST, PLAYER1_TEAM_ID NULLS FIRST, PLAYER2_ID NULLS FIRST, PLAYER2_NAME NULLS FIRST, PLAYER2_TEAM_ID NULLS FIRST, PERSON1TYPE NULLS FIRST, VIDEO_AVAILABLE_FLAG NULLS FIRST) AS rn
  FROM plays
)
SELECT GAME_ID, EVENTNUM AS event_seq, EVENTMSGTYPE, PERIOD, PCTIMESTRING, SCORE, VISITORSCORE, SCOREMARGIN,
       PLAYER1_ID, PLAYER1_TEAM_ID,
       try_cast(trim(SCORE) AS INTEGER) AS home_score,
       try_cast(trim(VISITORSCORE) AS INTEGER) AS away_score,
       coalesce((SCORE IS NOT NULL AND try_cast(trim(SCORE) AS INTEGER) IS NULL)
             OR (VISITORSCORE IS NOT NULL AND try_cast(trim(VISITORSCORE) AS INTEGER) IS NULL), false) AS score_text_bad,
       ingested_at
FROM ev WHERE rn = 1
