-- uses: player_spine, attach_manager
SELECT season, league_id, element, gw, entry_id, position
FROM (SELECT DISTINCT season, league_id FROM league_entries)
JOIN player_spine USING (season)
LEFT JOIN attach_manager USING (season, league_id, element, gw)
