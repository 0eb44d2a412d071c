-- uses: require_rows, player_dimension
SELECT season, element, gw, fixture_seq, stat, points, value
FROM require_rows SEMI JOIN player_dimension USING (season, element)
