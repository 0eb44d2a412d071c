-- uses: settled_sides
SELECT season, league_id, team, opponent, count(*) AS played,
    count(*) FILTER (team_result = 'Win') AS won, count(*) FILTER (team_result = 'Draw') AS drawn,
    count(*) FILTER (team_result = 'Lose') AS lost, sum(team_points)::BIGINT AS points_for,
    sum(opponent_points)::BIGINT AS points_against, max(points_difference) AS best_margin,
    max(gw) AS last_gw
FROM settled_sides
GROUP BY ALL
