-- uses: judged_fetches
SELECT fetch_id, feed, season, league_id, entry_id, gw, fetched_at, strlen(body) AS body_bytes
FROM judged_fetches
WHERE source = 'league_payloads' AND verdict = 'current'
