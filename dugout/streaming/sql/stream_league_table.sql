-- uses: settled_sides
SELECT season, league_id, team, count(*) AS played, sum(team_points)::BIGINT AS points_for,
    sum(result_points)::BIGINT AS league_points, max(gw) AS last_gw,
    (row_number() OVER (
        PARTITION BY season, league_id ORDER BY league_points DESC, points_for DESC, team
    ))::INT AS league_position
FROM settled_sides
GROUP BY season, league_id, team
