-- uses: weekly_standings
SELECT season, league_id, team, opponent, gw, finished, team_points, opponent_points, team_result,
    points_difference, result_points, opponent_entry_id, opponent_name, opponent_player_first_name,
    opponent_player_last_name, team_entry_id, team_name, team_player_first_name,
    team_player_last_name, cumulative_team_points, cumulative_opponent_points,
    cumulative_result_points
FROM weekly_standings
