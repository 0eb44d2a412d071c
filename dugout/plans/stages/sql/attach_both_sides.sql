-- uses: running_totals
SELECT * EXCLUDE (cumulative_team_points, cumulative_opponent_points, cumulative_result_points)
FROM running_totals
