-- uses: judged_fetches, list_items
SELECT f.fetch_id, field, f.season, count(src_pos) AS item_count,
    count(*) FILTER (list_contains(json_keys(item), field)) AS present_count,
    count(item->>field) AS filled_count, present_count > 0 AS available
FROM (
    SELECT fetch_id, season, unnest([
        'id', 'first_name', 'second_name', 'web_name', 'element_type', 'team', 'total_points',
        'form', 'points_per_game', 'goals_scored', 'assists', 'clean_sheets', 'minutes',
        'draft_rank', 'ict_index', 'ep_next', 'bonus', 'starts']) AS field
    FROM judged_fetches WHERE feed = 'catalogue' AND defect IS NULL
) f
LEFT JOIN list_items i ON i.fetch_id = f.fetch_id AND i.feed = 'catalogue' AND list = 'elements'
GROUP BY f.fetch_id, field, f.season
