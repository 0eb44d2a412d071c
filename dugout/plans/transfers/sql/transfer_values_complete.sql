-- uses: named_transfers, week_points
SELECT *, points_in - points_out AS net_points
FROM (
    SELECT *,
        if(event IS NULL, NULL, (
            SELECT coalesce(sum(points), 0)::BIGINT FROM week_points w
            WHERE w.season = t.season AND element = element_in AND gw >= event)) AS points_in,
        if(event IS NULL, NULL, (
            SELECT coalesce(sum(points), 0)::BIGINT FROM week_points w
            WHERE w.season = t.season AND element = element_out AND gw >= event)) AS points_out
    FROM named_transfers t
)
