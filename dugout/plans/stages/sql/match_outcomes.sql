-- uses: match_sides
SELECT * EXCLUDE (points_difference, result_points) FROM match_sides
