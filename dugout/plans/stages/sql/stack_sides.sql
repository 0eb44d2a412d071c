-- uses: match_sides
SELECT * EXCLUDE (team_result, points_difference, result_points) FROM match_sides
