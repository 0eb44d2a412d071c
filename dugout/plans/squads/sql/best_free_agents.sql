-- uses: week_points
SELECT season, league_id, gw, element_type,
    (row_number() OVER (
        PARTITION BY season, league_id, gw, element_type ORDER BY points DESC, element
    ))::INT AS place,
    element, web_name, points
FROM (SELECT DISTINCT season, league_id, gw FROM lineup_picks)
JOIN week_points USING (season, gw)
JOIN (SELECT *, id AS element FROM players WHERE element_type IS NOT NULL) USING (season, element)
ANTI JOIN lineup_picks USING (season, league_id, gw, element)
QUALIFY place <= 3
