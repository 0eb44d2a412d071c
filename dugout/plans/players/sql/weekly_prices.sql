WITH in_force AS (
    SELECT c.season, id AS element_id, gw, first_name || ' ' || second_name AS player_name, value,
        round
    FROM (SELECT *, unnest(range(1, 39))::INT AS gw FROM classic_players) c
    LEFT JOIN price_history h ON h.season = c.season AND element_id = id AND round BETWEEN 1 AND gw
    QUALIFY row_number() OVER (PARTITION BY c.season, id, gw ORDER BY round DESC, src_pos DESC) = 1
)
SELECT season, element_id, gw, player_name, value / 10 AS price, round AS price_round,
    value - lag(value) OVER (PARTITION BY season, element_id ORDER BY gw) AS change_tenths
FROM in_force
