-- Every request with its number in the league and both players' names.
-- uses: requests_once
SELECT r.season, league_id,
    (row_number() OVER (PARTITION BY r.season, league_id ORDER BY r.src_pos))::INT AS id,
    entry, event, kind, result, element_in, element_out,
    coalesce(i.web_name, 'Unknown') AS name_in, coalesce(o.web_name, 'Unknown') AS name_out
FROM requests_once r
LEFT JOIN players i ON i.season = r.season AND i.id = element_in
LEFT JOIN players o ON o.season = r.season AND o.id = element_out
