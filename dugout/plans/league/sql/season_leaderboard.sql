-- uses: settled_sides
WITH managers AS (
    SELECT season, league_id, id AS team,
        count(*) OVER (PARTITION BY season, league_id) AS league_size
    FROM league_entries WHERE entry_id IS NOT NULL
), totals AS (
    SELECT season, league_id, team, sum(team_points)::BIGINT AS points_for, league_size
    FROM managers JOIN settled_sides USING (season, league_id, team)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season ORDER BY points_for DESC) AS season_rank,
    rank() OVER (PARTITION BY season, league_size ORDER BY points_for DESC) AS size_rank,
    (rank() OVER (PARTITION BY season ORDER BY points_for) - 1)
        / count(*) OVER (PARTITION BY season) AS share_beaten
FROM totals
