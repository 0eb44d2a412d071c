SELECT season, league_id, id, unnest(range(1, 39))::INT AS gw FROM league_entries
