-- uses: price_in_millions, full_name
SELECT p.season, id AS element, round AS gw, src_pos AS price_pos, player_name, price
FROM price_in_millions p JOIN full_name n ON n.season = p.season AND id = element_id
