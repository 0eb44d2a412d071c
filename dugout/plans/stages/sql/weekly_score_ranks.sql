-- uses: weekly_standings
SELECT season, league_id, gw, team, opponent, gw_team_points_rank, gw_opponent_points_rank
FROM weekly_standings
