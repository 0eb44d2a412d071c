-- uses: transfer_values
SELECT season, league_id, entry, count(*) AS transfers, count(*) FILTER (kind = 'w') AS waivers,
    count(*) FILTER (gain > 0) AS gainful, sum(gain) AS net_points,
    first(id ORDER BY gain DESC, id) AS best_id, first(id ORDER BY gain, id) AS worst_id,
    (rank() OVER (PARTITION BY season, league_id ORDER BY net_points DESC))::INT AS net_rank
FROM (SELECT *, total_points_in - total_points_out AS gain FROM transfer_values WHERE result = 'a')
GROUP BY season, league_id, entry
