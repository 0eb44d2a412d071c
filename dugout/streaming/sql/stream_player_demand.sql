-- uses: requests_once
SELECT to_timestamp((floor(epoch(added) / 21600) - back) * 21600) AS window_start, season,
    element_in, count(*) AS requests, count(*) FILTER (kind = 'w') AS waivers,
    count(*) FILTER (result = 'a') AS accepted
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM requests_once)
GROUP BY ALL
