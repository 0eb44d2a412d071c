-- uses: judged_fetches, live_lines
WITH fetches AS (
    SELECT season, gw, fetch_id, fetched_at,
        lag(fetch_id) OVER (PARTITION BY season, gw ORDER BY fetched_at, fetch_id) AS previous
    FROM judged_fetches WHERE feed = 'live' AND gw IS NOT NULL AND defect IS NULL
), totals AS (
    SELECT season, gw, fetch_id, element_id, sum(points)::BIGINT AS points
    FROM live_lines GROUP BY ALL
)
SELECT f.season, f.gw, element_id, f.fetch_id, fetched_at,
    coalesce(max(points) FILTER (t.fetch_id = previous), 0) AS old_points,
    coalesce(max(points) FILTER (t.fetch_id = f.fetch_id), 0) AS new_points
FROM fetches f
JOIN totals t USING (season, gw)
WHERE previous IS NOT NULL
GROUP BY ALL
HAVING old_points <> new_points
