SELECT season, id AS element, src_pos AS catalogue_pos, code, first_name, second_name, web_name,
    element_type, team
FROM players
