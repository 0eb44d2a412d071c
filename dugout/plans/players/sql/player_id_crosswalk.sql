SELECT season, id, CASE WHEN same THEN id WHEN namesakes = 1 THEN other END AS classic_id,
    CASE
        WHEN same THEN 'same_id' WHEN namesakes = 0 THEN 'unmatched'
        WHEN namesakes = 1 THEN 'other_id' ELSE 'ambiguous'
    END AS verdict,
    namesakes
FROM (
    SELECT p.season, p.id, bool_or(c.id = p.id) AS same, count(c.id) AS namesakes,
        max(c.id) AS other
    FROM players p
    LEFT JOIN classic_players c ON c.season = p.season
        AND lower(trim(c.first_name, ' ')) = lower(trim(p.first_name, ' '))
        AND lower(trim(c.second_name, ' ')) = lower(trim(p.second_name, ' '))
    GROUP BY ALL
)
