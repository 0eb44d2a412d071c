-- uses: ranked_board
SELECT season, league_id, element_type, player, choice_pos, pick_order, position_pick_order
FROM ranked_board
