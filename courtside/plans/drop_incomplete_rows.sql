-- Team-games without a missing value in any column.
WITH tg0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, GAME_ID ORDER BY fetched_at DESC, AST DESC, TOV DESC, PF DESC) AS rn_
    FROM game_logs) WHERE rn_ = 1
)
SELECT TEAM_ID, GAME_ID, WL, PTS, PLUS_MINUS FROM tg0 WHERE SEASON_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND TEAM_ABBREVIATION IS NOT NULL AND TEAM_NAME IS NOT NULL AND GAME_ID IS NOT NULL AND GAME_DATE IS NOT NULL AND MATCHUP IS NOT NULL AND WL IS NOT NULL AND MIN IS NOT NULL AND NOT isnan(MIN) AND PTS IS NOT NULL AND NOT isnan(PTS) AND FGM IS NOT NULL AND NOT isnan(FGM) AND FGA IS NOT NULL AND NOT isnan(FGA) AND FG3M IS NOT NULL AND NOT isnan(FG3M) AND FG3A IS NOT NULL AND NOT isnan(FG3A) AND FTM IS NOT NULL AND NOT isnan(FTM) AND FTA IS NOT NULL AND NOT isnan(FTA) AND OREB IS NOT NULL AND NOT isnan(OREB) AND DREB IS NOT NULL AND NOT isnan(DREB) AND AST IS NOT NULL AND NOT isnan(AST) AND STL IS NOT NULL AND NOT isnan(STL) AND BLK IS NOT NULL AND NOT isnan(BLK) AND TOV IS NOT NULL AND NOT isnan(TOV) AND PF IS NOT NULL AND NOT isnan(PF) AND REB IS NOT NULL AND NOT isnan(REB) AND FG_PCT IS NOT NULL AND NOT isnan(FG_PCT) AND FG3_PCT IS NOT NULL AND NOT isnan(FG3_PCT) AND FT_PCT IS NOT NULL AND NOT isnan(FT_PCT) AND PLUS_MINUS IS NOT NULL AND NOT isnan(PLUS_MINUS) AND fetched_at IS NOT NULL
