-- uses: list_items
SELECT season, league_id, src_pos, (item->>'event')::INT AS event,
    (item->>'finished')::BOOLEAN AS finished,
    (item->>'league_entry_1')::BIGINT AS league_entry_1,
    (item->>'league_entry_1_points')::INT AS league_entry_1_points,
    (item->>'league_entry_2')::BIGINT AS league_entry_2,
    (item->>'league_entry_2_points')::INT AS league_entry_2_points
FROM list_items
WHERE verdict = 'current' AND feed = 'details' AND list = 'matches'
