-- uses: league_table
SELECT season, seat, count(*) AS teams, count(*) FILTER (league_position = 1) AS leaders,
    sum(1 / field) AS expected_leaders,
    sum(won) / sum(played) AS win_share, sum(points_for) / sum(played) AS mean_score
FROM (
    SELECT season, league_id, entry AS entry_id, min(pick) AS seat
    FROM draft_choices WHERE round = 1 AND pick IS NOT NULL GROUP BY ALL
)
JOIN (SELECT *, id AS team FROM league_entries) USING (season, league_id, entry_id)
JOIN (
    SELECT *, count(*) OVER (PARTITION BY season, league_id) AS field
    FROM league_table WHERE played > 0
) USING (season, league_id, team)
GROUP BY ALL
