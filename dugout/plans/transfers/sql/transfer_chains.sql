-- uses: requests_once
WITH RECURSIVE accepted AS (
    SELECT season, league_id, src_pos, entry, element_in, element_out
    FROM requests_once WHERE result = 'a' AND entry IS NOT NULL
), linked AS (
    SELECT a.*, max(p.src_pos) AS parent
    FROM accepted a
    LEFT JOIN accepted p ON p.season = a.season AND p.league_id = a.league_id AND p.entry = a.entry
        AND p.element_in = a.element_out AND p.src_pos < a.src_pos
    GROUP BY ALL
), chains AS (
    SELECT season, league_id, src_pos, entry, element_in, src_pos AS root_src_pos,
        element_out AS origin_element, 1 AS depth
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.season, l.league_id, l.src_pos, l.entry, l.element_in, root_src_pos, origin_element,
        depth + 1
    FROM chains c
    JOIN linked l ON l.season = c.season AND l.league_id = c.league_id AND parent = c.src_pos
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM linked l
    WHERE l.season = c.season AND l.league_id = c.league_id AND parent = c.src_pos
) AS is_last
FROM chains c
