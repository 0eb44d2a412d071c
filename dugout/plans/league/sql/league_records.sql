-- uses: settled_sides
SELECT season, league_id, record, gw, team, opponent, team_points, opponent_points
FROM (
    SELECT *, 'highest_score' AS record, team_points AS merit FROM settled_sides
    UNION ALL
    SELECT *, 'lowest_score', -team_points FROM settled_sides
    UNION ALL
    SELECT *, 'biggest_win', points_difference FROM settled_sides WHERE team_result = 'Win'
    UNION ALL
    SELECT *, 'highest_losing_score', team_points FROM settled_sides WHERE team_result = 'Lose'
)
QUALIFY row_number() OVER (
    PARTITION BY season, league_id, record ORDER BY merit DESC, gw, team, opponent
) = 1
