-- uses: weekly_standings
SELECT season, league_id, gw, league_position, team_name FROM weekly_standings ORDER BY ALL
