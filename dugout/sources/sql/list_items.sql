-- Every item of every top-level list in the usable fetches.
-- uses: judged_fetches
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS src_pos
FROM (
    SELECT feed, season, league_id, entry_id, gw, element_id, fetch_id, fetched_at, verdict, list,
        json_extract(json_extract(doc, list), '$[*]') AS items
    FROM judged_fetches, unnest(json_keys(doc)) AS keys(list)
)
