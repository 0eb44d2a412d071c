-- uses: player_spine, flatten_prices
SELECT * FROM player_spine LEFT JOIN flatten_prices USING (season, element, gw)
