-- uses: requests_once
SELECT depth, if(depth >= 1, r.season::VARCHAR, 'all') AS season,
    if(depth >= 2, coalesce(r.kind, 'unknown'), 'all') AS kind,
    if(depth >= 3, coalesce(p.element_type::VARCHAR, 'unknown'), 'all') AS element_type,
    count(*) AS requests, count(*) FILTER (result = 'a') AS accepted,
    count(*) FILTER (result = 'a') / count(*) AS accepted_share,
    count(DISTINCT (r.season, league_id, entry)) FILTER (entry IS NOT NULL) AS managers
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM requests_once) r
LEFT JOIN players p ON p.season = r.season AND id = element_in
GROUP BY ALL
