-- uses: named_transfers, player_scores
WITH earned AS (
    SELECT season, league_id, number, gw, sum(total_points) AS points
    FROM player_scores GROUP BY ALL
), with_incoming AS (
    SELECT t.season, t.league_id, id, element_in::VARCHAR AS element_in,
        element_out::VARCHAR AS element_out, entry, event, kind, result, name_in AS web_name_x,
        name_out AS web_name_y, coalesce(sum(points), 0) AS total_points_in
    FROM named_transfers t
    LEFT JOIN earned e
        ON e.season = t.season AND e.league_id = t.league_id AND number = t.element_in::VARCHAR
    WHERE (gw IS NULL OR gw >= event)
        AND entry IS NOT NULL AND event IS NOT NULL AND kind IS NOT NULL AND result IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, coalesce(sum(points), 0) AS total_points_out
FROM with_incoming t
LEFT JOIN earned e ON e.season = t.season AND e.league_id = t.league_id AND number = element_out
WHERE gw IS NULL OR gw >= event
GROUP BY ALL
