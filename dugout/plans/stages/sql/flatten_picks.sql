-- uses: read_lineups, judged_fetches
SELECT l.*, fetch_id
FROM read_lineups l JOIN judged_fetches USING (season, league_id, entry_id, gw)
WHERE verdict = 'current'
