-- Every match from each of its two sides, with the result by the scores.
-- uses: matches_once
SELECT *,
    CASE sign(team_points - opponent_points)
        WHEN 1 THEN 'Win' WHEN 0 THEN 'Draw' WHEN -1 THEN 'Lose' ELSE 'Unknown'
    END AS team_result,
    team_points - opponent_points AS points_difference,
    CASE team_result WHEN 'Win' THEN 3 WHEN 'Draw' THEN 1 WHEN 'Lose' THEN 0 END AS result_points
FROM (
    SELECT season, league_id, event AS gw, finished, league_entry_1 AS team,
        league_entry_2 AS opponent, league_entry_1_points AS team_points,
        league_entry_2_points AS opponent_points
    FROM matches_once
    UNION ALL
    SELECT season, league_id, event, finished, league_entry_2, league_entry_1,
        league_entry_2_points, league_entry_1_points
    FROM matches_once
)
