-- uses: list_items
SELECT season, src_pos, (item->>'id')::BIGINT AS id, (item->>'code')::BIGINT AS code,
    item->>'first_name' AS first_name, item->>'second_name' AS second_name,
    item->>'web_name' AS web_name, (item->>'element_type')::INT AS element_type,
    (item->>'team')::BIGINT AS team, (item->>'total_points')::INT AS total_points,
    item->>'form' AS form, item->>'points_per_game' AS points_per_game,
    (item->>'goals_scored')::INT AS goals_scored, (item->>'assists')::INT AS assists,
    (item->>'clean_sheets')::INT AS clean_sheets, (item->>'minutes')::INT AS minutes,
    (item->>'draft_rank')::INT AS draft_rank, item->>'ict_index' AS ict_index,
    item->>'ep_next' AS ep_next, (item->>'bonus')::INT AS bonus, (item->>'starts')::INT AS starts
FROM list_items
WHERE verdict = 'current' AND feed = 'catalogue' AND list = 'elements'
