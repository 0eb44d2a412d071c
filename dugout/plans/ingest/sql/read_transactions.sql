-- uses: list_items
SELECT season, league_id, src_pos, (item->>'element_in')::BIGINT AS element_in,
    (item->>'element_out')::BIGINT AS element_out, (item->>'entry')::BIGINT AS entry,
    (item->>'event')::INT AS event, item->>'kind' AS kind, item->>'result' AS result,
    (item->>'added')::TIMESTAMPTZ AS added
FROM list_items
WHERE verdict = 'current' AND feed = 'transactions' AND list = 'transactions'
