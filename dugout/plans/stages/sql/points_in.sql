-- uses: scores_since
SELECT season, league_id, id, element_in, total_points_in FROM scores_since
WHERE entry IS NOT NULL AND event IS NOT NULL AND kind IS NOT NULL AND result IS NOT NULL
    AND NOT lapsed_in
