-- uses: choices_once
WITH eligible AS (
    SELECT * FROM players WHERE element_type IS NOT NULL AND total_points IS NOT NULL
), first_taken AS (
    SELECT season, league_id, element, min(src_pos) AS went_at FROM choices_once GROUP BY ALL
)
SELECT c.season, c.league_id, c.src_pos, entry, c.element, chosen.total_points AS points,
    arg_min(other.id, (-other.total_points, other.id)) AS best_element,
    max(other.total_points) AS best_points,
    max(other.total_points - chosen.total_points) AS points_missed
FROM choices_once c
JOIN eligible chosen ON chosen.season = c.season AND chosen.id = c.element
JOIN eligible other ON other.season = c.season AND other.element_type = chosen.element_type
LEFT JOIN first_taken f
    ON f.season = c.season AND f.league_id = c.league_id AND f.element = other.id
WHERE other.id = chosen.id OR went_at IS NULL OR went_at >= c.src_pos
GROUP BY ALL
