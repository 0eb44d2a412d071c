SELECT season, id, first_name || ' ' || second_name AS player_name FROM classic_players
