SELECT season, league_id, id, entry_id FROM league_entries WHERE entry_id IS NOT NULL
