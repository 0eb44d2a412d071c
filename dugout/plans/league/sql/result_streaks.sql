-- uses: settled_sides
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY season, league_id, team ORDER BY gw, opponent) AS n,
        row_number() OVER (
            PARTITION BY season, league_id, team, team_result ORDER BY gw, opponent
        ) AS n_alike
    FROM settled_sides
)
SELECT season, league_id, team, (row_number() OVER (own ORDER BY min(n)))::INT AS streak_no,
    team_result AS result, min(gw) AS first_gw, max(gw) AS last_gw, count(*) AS match_count,
    row_number() OVER (own ORDER BY min(n) DESC) = 1 AS is_current
FROM numbered
GROUP BY season, league_id, team, team_result, n - n_alike
WINDOW own AS (PARTITION BY season, league_id, team)
