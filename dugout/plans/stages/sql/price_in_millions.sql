SELECT season, element_id, src_pos, round, value, value / 10 AS price FROM price_history
