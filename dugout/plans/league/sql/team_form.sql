-- uses: settled_sides
SELECT season, league_id, team, (row_number() OVER w)::INT AS match_no, gw,
    string_agg(team_result[1], '') OVER w AS form,
    (sum(result_points) OVER w)::BIGINT AS form_points, avg(team_points) OVER w AS mean_score
FROM settled_sides
WINDOW w AS (PARTITION BY season, league_id, team ORDER BY gw, opponent ROWS 4 PRECEDING)
