-- uses: densify_scores
SELECT season, element, gw, coalesce(total_points, 0) AS total_points,
    coalesce(minutes_played, 'no') AS minutes_played
FROM densify_scores
