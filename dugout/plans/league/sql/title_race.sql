-- uses: match_sides, league_table
WITH teams AS (
    SELECT season, league_id, team, league_points, (
        SELECT count(*) FROM match_sides s
        JOIN league_entries o ON o.season = s.season AND o.league_id = s.league_id AND id = opponent
        WHERE s.season = t.season AND s.league_id = t.league_id AND s.team = t.team
            AND finished IS NOT TRUE
    ) AS remaining, league_position
    FROM league_table t
), reaching AS (
    SELECT *, league_points + 3 * remaining AS max_points FROM teams
)
SELECT * EXCLUDE (league_position),
    greatest(max(league_points) OVER rivals - league_points, 0) AS points_behind,
    CASE
        WHEN max(remaining) OVER (PARTITION BY season, league_id) = 0
            THEN if(league_position = 1, 'clinched', 'eliminated')
        WHEN max_points < max(league_points) OVER rivals THEN 'eliminated'
        WHEN league_points > max(max_points) OVER rivals THEN 'clinched'
        ELSE 'open'
    END AS outlook
FROM reaching
WINDOW rivals AS (
    PARTITION BY season, league_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
