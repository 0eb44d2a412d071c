-- uses: ranked_board
SELECT season, league_id, element_type, player, choice_pos, total_points,
    all_players_position_points_rank
FROM ranked_board
