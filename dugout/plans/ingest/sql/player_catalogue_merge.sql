-- uses: read_players
SELECT season, id, i.web_name, i.element_type, i.team, i.total_points,
    CASE
        WHEN s.src_pos IS NULL THEN 'inserted'
        WHEN i.web_name IS DISTINCT FROM s.web_name OR i.team IS DISTINCT FROM s.team
            OR i.element_type IS DISTINCT FROM s.element_type
            OR i.total_points IS DISTINCT FROM s.total_points THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM read_players i LEFT JOIN players s USING (season, id)
UNION ALL
SELECT season, id, web_name, element_type, team, total_points,
    if(season IN (SELECT season FROM read_players), 'departed', 'unchanged')
FROM players ANTI JOIN read_players USING (season, id)
