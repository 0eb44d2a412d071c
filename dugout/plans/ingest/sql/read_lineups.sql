-- uses: list_items
SELECT season, league_id, entry_id, gw, src_pos, (item->>'element')::BIGINT AS element,
    (item->>'position')::INT AS position
FROM list_items
WHERE verdict = 'current' AND feed = 'lineups' AND list = 'picks'
    AND entry_id IS NOT NULL AND gw IS NOT NULL
