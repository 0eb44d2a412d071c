-- uses: weekly_standings
SELECT season, league_id,
    row_number() OVER (PARTITION BY season, league_id ORDER BY gw, league_position) AS record_no,
    23 AS field_count, gw, team, team_entry_id, team_name, team_points, gw_team_points_rank
FROM weekly_standings
