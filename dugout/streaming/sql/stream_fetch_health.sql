SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, feed,
    count(*) AS fetches, count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 403) AS expired,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 403, 404, 429)) AS other_failures,
    count(DISTINCT (season, league_id)) FILTER (http_status = 403) AS leagues_locked_out
FROM (SELECT DISTINCT * FROM league_payloads)
GROUP BY ALL
