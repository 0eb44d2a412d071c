-- uses: scored_picks
SELECT t.season, league_id, entry_id,
    (row_number() OVER (own ORDER BY points DESC, element))::INT AS place, element,
    coalesce(web_name, 'Unknown') AS web_name, t.starts, points,
    (sum(points) OVER own)::BIGINT AS team_points
FROM (
    SELECT season, league_id, entry_id, element, count(*) AS starts, sum(points)::BIGINT AS points
    FROM scored_picks WHERE started GROUP BY ALL
) t
LEFT JOIN players p ON p.season = t.season AND id = element
WINDOW own AS (PARTITION BY t.season, league_id, entry_id)
QUALIFY place <= 3
