-- uses: picks_once
SELECT season, league_id, entry_id, gw, coalesce(entry_name, 'Average') AS entry_name,
    player_first_name, player_last_name, element, position
FROM picks_once JOIN league_entries USING (season, league_id, entry_id)
