-- uses: attach_manager, player_dimension
SELECT season, element, league_id, entry_id, gw, position, catalogue_pos, first_name, second_name,
    web_name, element_type, team
FROM attach_manager JOIN player_dimension USING (season, element)
