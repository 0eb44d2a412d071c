-- uses: requests_once
WITH marked AS (
    SELECT *, coalesce(added - lag(added) OVER w > INTERVAL 30 MINUTE, true) AS opens
    FROM requests_once WHERE entry IS NOT NULL
    WINDOW w AS (PARTITION BY season, league_id, entry ORDER BY added)
), assigned AS (
    SELECT *, max(added) FILTER (opens) OVER w AS first_added
    FROM marked WINDOW w AS (PARTITION BY season, league_id, entry ORDER BY added)
)
SELECT season, league_id, entry, first_added, max(added) AS last_added, count(*) AS requests,
    count(*) FILTER (result = 'a') AS accepted
FROM assigned
GROUP BY ALL
