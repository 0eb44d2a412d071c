-- uses: settled_sides
SELECT season, league_id, team, count(*) AS played, sum(result_points)::BIGINT AS league_points,
    sum(wins)::BIGINT AS all_play_wins, sum(rivals - wins - losses)::BIGINT AS all_play_draws,
    sum(losses)::BIGINT AS all_play_losses,
    sum((3 * wins + rivals - wins - losses) / rivals) AS expected_points
FROM (
    SELECT *, rank() OVER (week ORDER BY team_points) - 1 AS wins,
        rank() OVER (week ORDER BY team_points DESC) - 1 AS losses, count(*) OVER week - 1 AS rivals
    FROM settled_sides
    WINDOW week AS (PARTITION BY season, league_id, gw)
)
GROUP BY ALL
