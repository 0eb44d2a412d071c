-- uses: matches_once, read_matches, judged_fetches
WITH incoming AS (
    SELECT m.* EXCLUDE (src_pos), fetched_at
    FROM read_matches m JOIN judged_fetches USING (season, league_id)
    WHERE feed = 'details' AND verdict = 'current'
), taken AS (
    SELECT i.*, if(s.fetched_at IS NULL, 'inserted', 'updated') AS action
    FROM incoming i LEFT JOIN matches_once s USING (season, league_id, event, league_entry_1)
    WHERE s.fetched_at IS NULL OR i.fetched_at > s.fetched_at AND (
        i.finished IS DISTINCT FROM s.finished OR i.league_entry_2 <> s.league_entry_2
        OR i.league_entry_1_points IS DISTINCT FROM s.league_entry_1_points
        OR i.league_entry_2_points IS DISTINCT FROM s.league_entry_2_points)
)
SELECT season, league_id, event, league_entry_1, league_entry_2, finished, league_entry_1_points,
    league_entry_2_points, coalesce(action, 'unchanged') AS action
FROM (
    SELECT * FROM taken
    UNION ALL BY NAME
    SELECT * FROM matches_once ANTI JOIN taken USING (season, league_id, event, league_entry_1)
)
