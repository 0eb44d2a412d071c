-- uses: week_points, player_dimension
SELECT season, element, gw, points AS total_points, appeared::INT AS played
FROM week_points SEMI JOIN player_dimension USING (season, element)
