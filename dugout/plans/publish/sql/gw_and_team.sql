SELECT season, league_id, unnest(range(1, 39))::INT AS gw, entry_id::VARCHAR AS entry_id,
    coalesce(entry_name, 'Average') AS team_name, id AS team,
    player_first_name AS team_player_first_name, player_last_name AS team_player_last_name,
    short_name, waiver_pick,
    (row_number() OVER (PARTITION BY season, league_id ORDER BY team_name, src_pos))::INT
        AS alphabetic_order
FROM league_entries
