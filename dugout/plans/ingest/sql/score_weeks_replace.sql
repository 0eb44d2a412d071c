-- uses: lines_once, read_score_lines
SELECT season, gw, element_id, count(*) AS line_count,
    coalesce(sum(points), 0)::BIGINT AS total_points, origin
FROM (
    SELECT *, 'refetched' AS origin FROM read_score_lines
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM lines_once ANTI JOIN read_score_lines USING (season, gw)
)
GROUP BY ALL
