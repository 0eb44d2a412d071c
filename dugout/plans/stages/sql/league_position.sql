-- uses: weekly_standings
SELECT season, league_id, gw, team, opponent, league_position::BIGINT AS league_position
FROM weekly_standings
