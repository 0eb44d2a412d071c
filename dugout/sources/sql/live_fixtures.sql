-- Every player in the usable scoring fetches, with their list of fixtures.
-- uses: judged_fetches
SELECT season, gw, fetch_id, verdict, player.key::BIGINT AS element_id,
    json_extract(player.value, '$.explain[*]') AS fixtures
FROM (
    SELECT season, gw, fetch_id, verdict,
        unnest(map_entries(try_cast(doc->'elements' AS MAP(VARCHAR, JSON)))) AS player
    FROM judged_fetches
    WHERE feed = 'live' AND gw IS NOT NULL
)
