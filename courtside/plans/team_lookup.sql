-- Team abbreviations of the league list resolved to team ids by exact text.
SELECT a.TEAM_ABBREVIATION, t.id AS team_id, t.full_name
FROM (SELECT DISTINCT TEAM_ABBREVIATION FROM game_logs) a LEFT JOIN teams t ON t.abbreviation = a.TEAM_ABBREVIATION
