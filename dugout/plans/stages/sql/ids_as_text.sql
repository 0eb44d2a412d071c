SELECT season, league_id, id, entry_id::VARCHAR AS entry_id FROM league_entries
