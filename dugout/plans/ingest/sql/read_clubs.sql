-- uses: list_items
SELECT season, (item->>'id')::BIGINT AS id, item->>'short_name' AS short_name
FROM list_items
WHERE verdict = 'current' AND feed = 'catalogue' AND list = 'teams' AND (item->>'id') IS NOT NULL
