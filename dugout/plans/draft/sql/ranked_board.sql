-- Every league's draft board with its ranks, before the other player columns are added.
-- uses: choices_once
WITH board AS (
    SELECT p.season, l.league_id, id AS player, p.src_pos AS catalogue_pos, c.src_pos AS choice_pos,
        element_type, total_points, element, entry, entry_name, round, pick,
        ((round - 1) * 9 + pick)::DOUBLE AS pick_order
    FROM (SELECT DISTINCT season, league_id FROM choices_once) l
    JOIN players p ON p.season = l.season
    LEFT JOIN choices_once c ON c.season = l.season AND c.league_id = l.league_id AND element = id
), ranked AS (
    SELECT *,
        if(element_type + total_points IS NULL OR entry_name IS NULL, NULL, row_number() OVER (
            role ORDER BY entry_name IS NULL, total_points DESC, catalogue_pos, player, choice_pos
        ))::DOUBLE AS position_points_rank,
        if(element_type + total_points IS NULL, NULL, row_number() OVER (
            role ORDER BY total_points DESC, catalogue_pos, player, choice_pos
        ))::DOUBLE AS all_players_position_points_rank,
        if(element_type + pick_order IS NULL, NULL, rank() OVER (role ORDER BY pick_order)
            + (count(*) OVER (PARTITION BY season, league_id, element_type, pick_order) - 1) / 2
        ) AS position_pick_order,
        position_pick_order - position_points_rank AS points_vs_position_pick,
        position_pick_order - all_players_position_points_rank
            AS all_players_points_vs_position_pick
    FROM board
    WINDOW role AS (PARTITION BY season, league_id, element_type)
)
SELECT *,
    if(points_vs_position_pick IS NULL, NULL, row_number() OVER (
        role ORDER BY points_vs_position_pick DESC, catalogue_pos, player, choice_pos
    ))::DOUBLE AS points_vs_position_pick_rank,
    if(all_players_points_vs_position_pick IS NULL, NULL, row_number() OVER (
        role ORDER BY all_players_points_vs_position_pick DESC, catalogue_pos, player, choice_pos
    ))::DOUBLE AS all_players_points_vs_position_pick_rank
FROM ranked
WINDOW role AS (PARTITION BY season, league_id, element_type)
