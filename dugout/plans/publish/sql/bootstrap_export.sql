SELECT season, 'elements' AS section,
    (row_number() OVER (PARTITION BY season ORDER BY src_pos, players.id))::INT AS item_no,
    id::VARCHAR AS id, web_name AS name, total_points,
    'id,first_name,second_name,web_name,element_type,team,total_points,form,points_per_game,'
        || 'goals_scored,assists,clean_sheets,minutes,draft_rank,ict_index,ep_next,bonus,starts'
        AS field_names
FROM players
UNION ALL
SELECT season, 'teams', (row_number() OVER (PARTITION BY season ORDER BY id))::INT, id::VARCHAR,
    short_name, NULL, 'id,short_name'
FROM clubs SEMI JOIN players USING (season)
