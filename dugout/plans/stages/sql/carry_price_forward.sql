-- uses: attach_price, weekly_prices
SELECT a.season, element, a.gw, price_pos, if(w.price IS NULL, NULL, w.player_name) AS player_name,
    coalesce(a.price, w.price) AS price
FROM attach_price a
LEFT JOIN weekly_prices w ON w.season = a.season AND element_id = element AND w.gw = a.gw
