-- uses: ranked_board
SELECT season, league_id, element_type, player, choice_pos, points_vs_position_pick_rank
FROM ranked_board
