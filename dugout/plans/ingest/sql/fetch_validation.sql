-- uses: judged_fetches
SELECT source, fetch_id, feed, season, deliveries, verdict FROM judged_fetches
