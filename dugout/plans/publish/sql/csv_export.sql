-- uses: gw_and_team
SELECT season, league_id,
    row_number() OVER (PARTITION BY season, league_id ORDER BY gw, alphabetic_order) AS record_no,
    gw, team, entry_id, nullif(team_name, '') AS team_name, waiver_pick
FROM gw_and_team
