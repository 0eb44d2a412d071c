-- uses: ranked_board
SELECT season, league_id, element_type, player, choice_pos, points_vs_position_pick,
    all_players_points_vs_position_pick
FROM ranked_board
