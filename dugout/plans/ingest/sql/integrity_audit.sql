-- uses: matches_once, picks_once, choices_once, requests_once
SELECT season, league_id, rule, count(*) AS violations
FROM (
    SELECT season, league_id, 'match_unknown_member' AS rule FROM matches_once m
    WHERE 2 > (
        SELECT count(*) FROM league_entries e
        WHERE e.season = m.season AND e.league_id = m.league_id
            AND e.id IN (league_entry_1, league_entry_2))
    UNION ALL
    SELECT season, league_id, 'match_missing_score' FROM matches_once
    WHERE finished AND league_entry_1_points + league_entry_2_points IS NULL
    UNION ALL
    SELECT season, league_id, 'pick_unknown_entry'
    FROM picks_once ANTI JOIN league_entries USING (season, league_id, entry_id)
    UNION ALL
    SELECT k.season, league_id, 'pick_unknown_player'
    FROM picks_once k ANTI JOIN players p ON p.season = k.season AND p.id = element
    UNION ALL
    SELECT season, league_id, 'lineup_bad_slots' FROM picks_once
    GROUP BY season, league_id, entry_id, gw
    HAVING list(coalesce(position, 0) ORDER BY position) <> range(1, 16)
    UNION ALL
    SELECT season, league_id, 'player_many_owners' FROM picks_once
    GROUP BY season, league_id, gw, element HAVING count(*) > 1
    UNION ALL
    SELECT c.season, league_id, 'choice_unknown_player'
    FROM choices_once c ANTI JOIN players p ON p.season = c.season AND p.id = element
    UNION ALL
    SELECT r.season, league_id, 'request_unknown_player'
    FROM requests_once r
    LEFT JOIN players i ON i.season = r.season AND i.id = element_in
    LEFT JOIN players o ON o.season = r.season AND o.id = element_out
    WHERE i.id IS NULL OR o.id IS NULL
    UNION ALL
    SELECT season, league_id, 'request_null_key' FROM requests_once
    WHERE entry IS NULL OR event IS NULL OR kind IS NULL OR result IS NULL
)
GROUP BY ALL
