-- uses: list_items, read_classic_players
SELECT h.season, element_id, src_pos, player_name, (item->>'round')::INT AS round,
    (item->>'value')::INT AS value, value / 10 AS price
FROM list_items h
JOIN read_classic_players c ON c.season = h.season AND c.id = h.element_id
WHERE verdict = 'current' AND feed = 'history' AND list = 'history'
