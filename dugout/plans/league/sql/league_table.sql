-- uses: settled_sides
SELECT *,
    (row_number() OVER (
        PARTITION BY season, league_id ORDER BY league_points DESC, points_for DESC, team_name, team
    ))::INT AS league_position
FROM (
    SELECT e.season, e.league_id, e.id AS team, coalesce(e.entry_name, 'Average') AS team_name,
        count(gw) AS played, count(*) FILTER (team_result = 'Win') AS won,
        count(*) FILTER (team_result = 'Draw') AS drawn,
        count(*) FILTER (team_result = 'Lose') AS lost,
        coalesce(sum(team_points), 0)::BIGINT AS points_for,
        coalesce(sum(opponent_points), 0)::BIGINT AS points_against,
        coalesce(sum(result_points), 0)::BIGINT AS league_points
    FROM settled_sides s
    JOIN league_entries o ON o.season = s.season AND o.league_id = s.league_id AND o.id = opponent
    RIGHT JOIN league_entries e
        ON e.season = s.season AND e.league_id = s.league_id AND e.id = s.team
    GROUP BY ALL
)
