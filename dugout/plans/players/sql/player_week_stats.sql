-- uses: week_points
SELECT season, gw, element::VARCHAR AS number, points::DOUBLE AS total_points,
    CASE WHEN appeared THEN 'yes' WHEN NOT appeared THEN 'no' END AS minutes_played
FROM (SELECT season, id AS element, unnest(range(1, 39))::INT AS gw FROM players)
LEFT JOIN week_points USING (season, element, gw)
