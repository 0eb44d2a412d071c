-- uses: ranked_board
SELECT season, league_id, element_type, player, choice_pos, round, pick, pick_order
FROM ranked_board
