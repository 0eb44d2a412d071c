-- uses: attach_owner, densify_scores
SELECT season, element, gw, league_id, entry_id, position, total_points, minutes_played
FROM attach_owner JOIN densify_scores USING (season, element, gw)
WHERE entry_id IS NOT NULL
