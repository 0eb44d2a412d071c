-- uses: requests_once, week_points
SELECT b.*, coalesce(sum(points), 0)::BIGINT AS next_points
FROM (
    SELECT season, league_id, event, element_in, count(*) AS claims,
        count(DISTINCT entry) AS claimants,
        first(entry ORDER BY src_pos) FILTER (result = 'a') AS winner,
        first(entry ORDER BY added, src_pos) AS first_asker
    FROM requests_once
    WHERE kind = 'w' AND entry IS NOT NULL AND event IS NOT NULL
    GROUP BY ALL
    HAVING claimants >= 2
) b
LEFT JOIN week_points w
    ON w.season = b.season AND element = element_in AND gw BETWEEN event AND event + 3
GROUP BY ALL
