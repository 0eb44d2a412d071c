-- uses: list_items, read_clubs
WITH items AS (
    SELECT season, src_pos, item FROM list_items
    WHERE verdict = 'current' AND feed = 'catalogue' AND list = 'elements'
), sent AS (
    SELECT season, list_distinct(flatten(list(json_keys(item)))) AS names FROM items GROUP BY season
), kept AS (
    SELECT season, [field FOR field IN [
        'id', 'first_name', 'second_name', 'web_name', 'element_type', 'team', 'total_points',
        'form', 'points_per_game', 'goals_scored', 'assists', 'clean_sheets', 'minutes',
        'draft_rank', 'ict_index', 'ep_next', 'bonus', 'starts'
    ] IF list_contains(names, field)] AS fields
    FROM sent
)
SELECT season, 'elements' AS section, src_pos + 1 AS item_no, item->>'id' AS id,
    item->>'web_name' AS name, (item->>'total_points')::INT AS total_points,
    array_to_string(fields, ',') AS field_names,
    len([field FOR field IN fields IF (item->>field) IS NULL])::INT AS null_fields
FROM items JOIN kept USING (season)
UNION ALL
SELECT season, 'teams', (row_number() OVER (PARTITION BY season ORDER BY id))::INT, id::VARCHAR,
    short_name, NULL, 'id,short_name', (short_name IS NULL)::INT
FROM read_clubs SEMI JOIN kept USING (season)
