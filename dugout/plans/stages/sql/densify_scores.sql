-- uses: player_spine, played_label
SELECT * FROM player_spine LEFT JOIN played_label USING (season, element, gw)
