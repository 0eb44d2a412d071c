-- uses: scored_picks
SELECT season, league_id, entry_id, count(DISTINCT gw) AS weeks, max(gw) AS last_gw,
    sum(if(started, points, 0))::BIGINT AS starter_points,
    sum(if(started, 0, points))::BIGINT AS bench_points
FROM scored_picks
GROUP BY ALL
