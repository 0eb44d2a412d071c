SELECT season, league_id, id, coalesce(entry_name, 'Average') AS entry_name FROM league_entries
