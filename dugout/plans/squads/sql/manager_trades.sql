-- uses: squad_changes, lines_once
WITH moves AS (
    SELECT season, league_id, gw, o.entry_id AS giver, i.entry_id AS taker, element, (
        SELECT coalesce(sum(points), 0) FROM lines_once l
        WHERE l.season = o.season AND l.element_id = o.element AND l.gw >= o.gw
    ) AS points
    FROM squad_changes o JOIN squad_changes i USING (season, league_id, gw, element)
    WHERE o.direction = 'out' AND i.direction = 'in' AND NOT o.explained AND NOT i.explained
), flows AS (
    SELECT season, league_id, gw, giver, taker,
        string_agg(element, ',' ORDER BY element) AS players, sum(points)::BIGINT AS points
    FROM moves GROUP BY ALL
)
SELECT season, league_id, gw, a.taker AS entry_id, a.giver AS partner, a.players AS players_in,
    b.players AS players_out, a.points AS points_in, b.points AS points_out,
    a.points - b.points AS net_points
FROM flows a JOIN flows b USING (season, league_id, gw)
WHERE a.giver = b.taker AND a.taker = b.giver
