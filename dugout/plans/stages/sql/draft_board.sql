-- uses: ranked_board
SELECT season, player, league_id, choice_pos, element, entry, entry_name, round, pick,
    catalogue_pos, element_type, total_points
FROM ranked_board
