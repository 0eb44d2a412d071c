-- uses: judged_fetches, read_entries, read_classic_players
WITH needed AS (
    SELECT unnest(['details', 'choices', 'transactions']) AS feed, season, league_id
    FROM league_payloads
    UNION BY NAME
    SELECT 'lineups' AS feed, season, league_id, entry_id, unnest(range(1, 39))::INT AS gw
    FROM read_entries WHERE entry_id IS NOT NULL
    UNION BY NAME
    SELECT unnest(['catalogue', 'classic']) AS feed, season FROM judged_fetches
    UNION BY NAME
    SELECT 'live' AS feed, season, unnest(range(1, 39))::INT AS gw FROM judged_fetches
    UNION BY NAME
    SELECT 'history' AS feed, season, id AS element_id FROM read_classic_players
)
SELECT n.*, count(fetch_id) AS attempts,
    first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM needed n
LEFT JOIN judged_fetches f ON f.feed = n.feed AND f.season = n.season
    AND f.league_id IS NOT DISTINCT FROM n.league_id AND f.entry_id IS NOT DISTINCT FROM n.entry_id
    AND f.gw IS NOT DISTINCT FROM n.gw AND f.element_id IS NOT DISTINCT FROM n.element_id
GROUP BY ALL
HAVING count(doc) = 0
