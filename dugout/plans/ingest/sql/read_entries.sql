-- uses: list_items
SELECT season, league_id, src_pos, (item->>'id')::BIGINT AS id,
    (item->>'entry_id')::BIGINT AS entry_id, item->>'entry_name' AS entry_name,
    item->>'player_first_name' AS player_first_name, item->>'player_last_name' AS player_last_name,
    item->>'short_name' AS short_name, (item->>'waiver_pick')::INT AS waiver_pick
FROM list_items
WHERE verdict = 'current' AND feed = 'details' AND list = 'league_entries'
