-- A full recomputation over the newest members and matches of every league.
-- uses: judged_fetches, read_entries, read_matches, matches_once
WITH fetched AS (
    SELECT season, league_id FROM judged_fetches WHERE feed = 'details' AND verdict = 'current'
), members AS (
    SELECT *, true AS rebuilt FROM read_entries
    UNION ALL BY NAME
    SELECT *, false AS rebuilt FROM league_entries ANTI JOIN fetched USING (season, league_id)
), sides AS (
    SELECT season, league_id, event AS gw,
        unnest([league_entry_1, league_entry_2]) AS team,
        unnest([league_entry_2, league_entry_1]) AS opponent,
        unnest([league_entry_1_points, league_entry_2_points]) AS own,
        unnest([league_entry_2_points, league_entry_1_points]) AS other
    FROM (
        SELECT * FROM read_matches
        UNION ALL BY NAME
        SELECT * FROM matches_once ANTI JOIN fetched USING (season, league_id)
    )
), totals AS (
    SELECT s.*, coalesce(t.entry_name, 'Average') AS team_name, t.rebuilt,
        coalesce(['Lose', 'Draw', 'Win'][sign(own - other) + 2], 'Unknown') AS team_result,
        [0, 1, 3][sign(own - other) + 2] AS worth,
        if(own IS NULL, NULL, sum(own) OVER w)::BIGINT AS cumulative_team_points,
        if(worth IS NULL, NULL, sum(worth) OVER w)::BIGINT AS cumulative_result_points
    FROM (SELECT DISTINCT * FROM sides) s
    JOIN members t ON t.season = s.season AND t.league_id = s.league_id AND t.id = team
    JOIN members o ON o.season = s.season AND o.league_id = s.league_id AND o.id = opponent
    WINDOW w AS (PARTITION BY s.season, s.league_id, team ORDER BY gw, opponent)
)
SELECT season, league_id, gw,
    (row_number() OVER (
        PARTITION BY season, league_id, gw
        ORDER BY cumulative_result_points DESC, cumulative_team_points DESC, team_name, team,
            opponent
    ))::INT AS league_position,
    team, team_name, team_result, cumulative_team_points, cumulative_result_points, rebuilt
FROM totals
