-- uses: weekly_standings
SELECT season, league_id, team, count(*) AS weeks,
    count(*) FILTER (league_position = 1) AS weeks_top,
    min(league_position) AS best_position, max(league_position) AS worst_position,
    last(league_position ORDER BY gw, league_position) AS last_position,
    coalesce(max(-moved) FILTER (moved < 0), 0) AS biggest_climb,
    coalesce(max(moved) FILTER (moved > 0), 0) AS biggest_fall
FROM (
    SELECT *, league_position - lag(league_position) OVER w AS moved
    FROM weekly_standings
    WHERE finished
    WINDOW w AS (PARTITION BY season, league_id, team ORDER BY gw, league_position)
)
GROUP BY ALL
