-- uses: requests_once
WITH moves AS (
    SELECT season, event, unnest([element_in, element_out]) AS element, unnest([1, 0]) AS added
    FROM requests_once WHERE result = 'a' AND event IS NOT NULL
), counts AS (
    SELECT season, event, element, sum(added)::BIGINT AS adds, sum(1 - added)::BIGINT AS drops
    FROM moves GROUP BY ALL
)
SELECT c.season, event, chart,
    (row_number() OVER (PARTITION BY c.season, event, chart ORDER BY n DESC, element))::INT
        AS place,
    element, coalesce(web_name, 'Unknown') AS web_name, adds, drops
FROM (SELECT *, unnest(['added', 'dropped']) AS chart, unnest([adds, drops]) AS n FROM counts) c
LEFT JOIN players p ON p.season = c.season AND id = element
WHERE n > 0
QUALIFY place <= 10
