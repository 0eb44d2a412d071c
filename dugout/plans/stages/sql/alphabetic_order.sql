-- uses: gw_and_team
SELECT DISTINCT season, league_id, team AS id, team_name AS entry_name, alphabetic_order
FROM gw_and_team
