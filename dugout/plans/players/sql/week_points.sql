-- Points and appearance of each player and gameweek that has score lines.
-- uses: lines_once
SELECT season, element_id AS element, gw, coalesce(sum(points), 0)::BIGINT AS points,
    count(*) FILTER (stat = 'minutes' AND value > 0) > 0 AS appeared
FROM lines_once
GROUP BY ALL
