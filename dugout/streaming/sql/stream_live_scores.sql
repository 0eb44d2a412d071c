-- uses: live_lines
SELECT season, gw, element_id, coalesce(sum(points), 0)::BIGINT AS total_points,
    if(bool_or(stat = 'minutes' AND value > 0), 'yes', 'no') AS minutes_played, fetch_id
FROM live_lines
WHERE verdict = 'current'
GROUP BY ALL
