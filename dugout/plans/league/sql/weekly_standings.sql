-- uses: match_sides
WITH totals AS (
    SELECT s.season, s.league_id, gw, finished,
        team, t.entry_id::VARCHAR AS team_entry_id, coalesce(t.entry_name, 'Average') AS team_name,
        t.player_first_name AS team_player_first_name, t.player_last_name AS team_player_last_name,
        opponent, o.entry_id::VARCHAR AS opponent_entry_id,
        coalesce(o.entry_name, 'Average') AS opponent_name,
        o.player_first_name AS opponent_player_first_name,
        o.player_last_name AS opponent_player_last_name,
        team_points, opponent_points, points_difference, team_result, result_points,
        if(team_points IS NULL, NULL, sum(team_points) OVER w)::BIGINT AS cumulative_team_points,
        if(opponent_points IS NULL, NULL, sum(opponent_points) OVER w)::BIGINT
            AS cumulative_opponent_points,
        if(result_points IS NULL, NULL, sum(result_points) OVER w)::BIGINT
            AS cumulative_result_points
    FROM match_sides s
    JOIN league_entries t ON t.season = s.season AND t.league_id = s.league_id AND t.id = team
    JOIN league_entries o ON o.season = s.season AND o.league_id = s.league_id AND o.id = opponent
    WINDOW w AS (PARTITION BY s.season, s.league_id, team ORDER BY gw, opponent)
), placed AS (
    SELECT *,
        (row_number() OVER (
            week ORDER BY cumulative_result_points DESC, cumulative_team_points DESC, team_name,
                team, opponent
        ))::INT AS league_position,
        row_number() OVER (week ORDER BY team_points DESC) AS own_place,
        row_number() OVER (week ORDER BY opponent_points DESC) AS other_place
    FROM totals
    WINDOW week AS (PARTITION BY season, league_id, gw)
)
SELECT * EXCLUDE (own_place, other_place),
    if(team_points IS NULL, NULL,
        avg(own_place) OVER (PARTITION BY season, league_id, gw, team_points)
    ) AS gw_team_points_rank,
    if(opponent_points IS NULL, NULL,
        avg(other_place) OVER (PARTITION BY season, league_id, gw, opponent_points)
    ) AS gw_opponent_points_rank
FROM placed
