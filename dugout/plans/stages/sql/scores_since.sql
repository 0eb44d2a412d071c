-- uses: named_transfers, player_scores
WITH earned AS (
    SELECT season, league_id, number::BIGINT AS element, gw, sum(total_points) AS points
    FROM player_scores GROUP BY ALL
), with_incoming AS (
    SELECT t.season, t.league_id, element_out, element_in, entry, event, kind, result, id,
        coalesce(sum(points) FILTER (gw >= event), 0) AS total_points_in,
        coalesce(bool_and(gw < event), false) AS lapsed_in
    FROM named_transfers t
    LEFT JOIN earned e ON e.season = t.season AND e.league_id = t.league_id AND element = element_in
    GROUP BY ALL
)
SELECT t.*, coalesce(sum(points) FILTER (gw >= event), 0) AS total_points_out,
    coalesce(bool_and(gw < event), false) AS lapsed_out
FROM with_incoming t
LEFT JOIN earned e ON e.season = t.season AND e.league_id = t.league_id AND element = element_out
GROUP BY ALL
