-- uses: scored_picks
WITH by_role AS (
    SELECT season, league_id, entry_id, gw, sum(if(started, points, 0)) AS actual,
        count(*) FILTER (started) AS places,
        coalesce(list_sum(list(points ORDER BY points DESC)[1:places]), 0) AS best
    FROM scored_picks
    GROUP BY season, league_id, entry_id, gw, element_type
), by_week AS (
    SELECT season, league_id, entry_id, gw, sum(actual) AS actual, sum(best) AS best
    FROM by_role GROUP BY ALL
)
SELECT season, league_id, entry_id, count(*) AS weeks, sum(actual)::BIGINT AS actual_points,
    sum(best)::BIGINT AS best_points, sum(best - actual)::BIGINT AS regret,
    count(*) FILTER (best = actual) AS perfect_weeks,
    first(gw ORDER BY best - actual DESC, gw) AS worst_gw
FROM by_week
GROUP BY ALL
