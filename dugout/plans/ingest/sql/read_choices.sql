-- uses: list_items
SELECT season, league_id, src_pos, (item->>'element')::BIGINT AS element,
    (item->>'entry')::BIGINT AS entry, item->>'entry_name' AS entry_name,
    (item->>'round')::INT AS round, (item->>'pick')::INT AS pick
FROM list_items
WHERE verdict = 'current' AND feed = 'choices' AND list = 'choices'
