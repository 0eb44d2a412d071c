-- uses: requests_once, week_points
WITH accepted AS (
    SELECT season, league_id, src_pos, entry, event, element_in, element_out
    FROM requests_once WHERE result = 'a' AND entry IS NOT NULL AND event IS NOT NULL
), spans AS (
    SELECT a.*, min(z.event) AS released_gw
    FROM accepted a
    LEFT JOIN accepted z ON z.season = a.season AND z.league_id = a.league_id AND z.entry = a.entry
        AND z.element_out = a.element_in AND (z.event, z.src_pos) > (a.event, a.src_pos)
    GROUP BY ALL
)
SELECT *, points_in - points_out AS net_points
FROM (
    SELECT *,
        (SELECT coalesce(sum(points), 0)::BIGINT FROM week_points w
            WHERE w.season = s.season AND element = element_in AND gw >= event
                AND (released_gw IS NULL OR gw < released_gw)) AS points_in,
        (SELECT coalesce(sum(points), 0)::BIGINT FROM week_points w
            WHERE w.season = s.season AND element = element_out AND gw >= event
                AND (released_gw IS NULL OR gw < released_gw)) AS points_out
    FROM spans s
)
