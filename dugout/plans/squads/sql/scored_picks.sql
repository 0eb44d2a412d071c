-- Every pick with whether it starts, its week's points and its player's playing position.
-- uses: picks_once, week_points
SELECT season, league_id, entry_id, gw, element, coalesce(position <= 11, false) AS started,
    coalesce(points, 0) AS points, element_type
FROM picks_once
LEFT JOIN week_points USING (season, element, gw)
LEFT JOIN (SELECT season, id AS element, element_type FROM players) USING (season, element)
