SELECT season, id AS element, unnest(range(1, 39))::INT AS gw FROM players
