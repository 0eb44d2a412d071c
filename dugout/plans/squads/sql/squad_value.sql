-- uses: picks_once
WITH prices AS (
    SELECT k.season, element, gw, last(value ORDER BY round, src_pos) AS value
    FROM (SELECT DISTINCT season, element, gw FROM picks_once) k
    JOIN price_history h ON h.season = k.season AND element_id = element AND round <= gw
    GROUP BY ALL
)
SELECT season, league_id, entry_id, gw, count(value) AS priced,
    count(*) - count(value) AS unpriced, coalesce(sum(value), 0) / 10 AS squad_value,
    (rank() OVER (PARTITION BY season, league_id, gw ORDER BY squad_value DESC))::INT AS value_rank
FROM picks_once LEFT JOIN prices USING (season, element, gw)
GROUP BY season, league_id, entry_id, gw
