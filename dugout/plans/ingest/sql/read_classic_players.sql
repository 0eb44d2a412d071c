-- uses: list_items
SELECT season, (item->>'id')::BIGINT AS id, item->>'first_name' AS first_name,
    item->>'second_name' AS second_name, first_name || ' ' || second_name AS player_name
FROM list_items
WHERE verdict = 'current' AND feed = 'classic' AND list = 'elements'
