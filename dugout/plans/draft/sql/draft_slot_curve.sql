-- The fit at a pick is the least, over stretches' starts, of the greatest mean over their ends.
-- uses: overall_picks
WITH slots AS (
    SELECT o.season, overall_pick, count(*) AS n, sum(total_points) AS points,
        sum(n) OVER so_far AS n_so_far, sum(points) OVER so_far AS points_so_far
    FROM overall_picks o JOIN players p ON p.season = o.season AND id = element
    WHERE total_points IS NOT NULL
    GROUP BY o.season, overall_pick
    WINDOW so_far AS (PARTITION BY o.season ORDER BY overall_pick)
), stretches AS (
    SELECT z.*,
        max((z.points_so_far - a.points_so_far + a.points) / (z.n_so_far - a.n_so_far + a.n))
            OVER (PARTITION BY a.season, a.overall_pick ORDER BY z.overall_pick DESC) AS best
    FROM slots a JOIN slots z ON z.season = a.season AND z.overall_pick >= a.overall_pick
)
SELECT season, overall_pick, n AS choice_count, points / n AS mean_points,
    min(best) AS expected_points
FROM stretches
GROUP BY ALL
