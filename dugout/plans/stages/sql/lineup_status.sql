-- uses: attach_manager
SELECT season, league_id, entry_id, gw, element, position,
    if(position <= 11, 'played', 'benched') AS status
FROM attach_manager
