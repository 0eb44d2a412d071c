-- uses: scored_picks
SELECT season, league_id, entry_id, gw, count(*) FILTER (started) AS starters,
    sum(if(started, points, 0))::BIGINT AS starter_points,
    sum(if(started, 0, points))::BIGINT AS bench_points,
    sum(if(started AND element_type = 1, points, 0))::BIGINT AS keeper_points,
    sum(if(started AND element_type = 2, points, 0))::BIGINT AS defender_points,
    sum(if(started AND element_type = 3, points, 0))::BIGINT AS midfielder_points,
    sum(if(started AND element_type = 4, points, 0))::BIGINT AS forward_points,
    starter_points - keeper_points - defender_points - midfielder_points - forward_points
        AS other_points
FROM scored_picks
GROUP BY season, league_id, entry_id, gw
