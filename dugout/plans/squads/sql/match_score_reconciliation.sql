-- uses: match_sides, team_week_points
SELECT season, league_id, gw, team, team_points AS match_points, starter_points AS lineup_points,
    team_points - starter_points AS difference,
    CASE WHEN difference = 0 THEN 'equal' WHEN difference <> 0 THEN 'differs' ELSE 'no_lineup' END
        AS verdict
FROM match_sides
JOIN (SELECT *, id AS team FROM league_entries WHERE entry_id IS NOT NULL)
    USING (season, league_id, team)
LEFT JOIN team_week_points USING (season, league_id, entry_id, gw)
WHERE finished AND team_points IS NOT NULL
