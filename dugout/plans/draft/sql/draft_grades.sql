-- uses: ranked_board
SELECT season, league_id, entry, count(*) AS picks, sum(total_points)::BIGINT AS season_points,
    sum(gain) AS total_gain, first(player ORDER BY gain DESC, player) AS steal_element,
    first(player ORDER BY gain, player) AS bust_element,
    (rank() OVER (PARTITION BY season, league_id ORDER BY total_gain DESC))::INT AS grade_rank
FROM (SELECT *, all_players_points_vs_position_pick AS gain FROM ranked_board)
WHERE entry IS NOT NULL AND gain IS NOT NULL
GROUP BY season, league_id, entry
