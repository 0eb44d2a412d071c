-- uses: ranked_board
SELECT b.season, league_id, element::VARCHAR AS element, entry, entry_name, round, pick,
    id::VARCHAR AS id, code, first_name, second_name, web_name, p.element_type, team,
    p.total_points, form, points_per_game, goals_scored, assists, clean_sheets, minutes, draft_rank,
    ict_index, ep_next, bonus, starts, position_points_rank, pick_order, position_pick_order,
    points_vs_position_pick, points_vs_position_pick_rank, all_players_position_points_rank,
    all_players_points_vs_position_pick, all_players_points_vs_position_pick_rank
FROM ranked_board b JOIN players p ON p.season = b.season AND id = player
