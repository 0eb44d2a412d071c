-- uses: lines_once
WITH totals AS (
    SELECT p.season, id, total_points, coalesce(sum(points), 0)::BIGINT AS points,
        coalesce(sum(value) FILTER (stat = 'minutes'), 0)::BIGINT AS minutes,
        count(*) FILTER (stat = 'minutes' AND value > 0) AS appearances
    FROM players p LEFT JOIN lines_once l ON l.season = p.season AND element_id = id
    GROUP BY ALL
), prices AS (
    SELECT season, element_id AS id, last(value ORDER BY round, src_pos) / 10 AS last_price
    FROM price_history GROUP BY ALL
)
SELECT season, id, points, minutes, appearances,
    if(minutes > 0, 90 * points / minutes, NULL) AS points_per_90, last_price,
    if(last_price > 0, points / last_price, NULL) AS points_per_price,
    total_points - points AS catalogue_gap
FROM totals LEFT JOIN prices USING (season, id)
