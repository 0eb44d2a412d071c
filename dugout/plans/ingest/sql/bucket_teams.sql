-- uses: picks_once
SELECT season, league_id, entry_id, coalesce(entry_name, 'Average') AS entry_name,
    count(DISTINCT gw) AS lineups, count(*) AS picks
FROM picks_once JOIN league_entries USING (season, league_id, entry_id)
GROUP BY ALL
