SELECT season, * EXCLUDE (season, src_pos, code) FROM players
