-- Every team's rating is carried from one gameweek to the next, with or without a match.
-- uses: settled_sides
WITH RECURSIVE ratings AS (
    SELECT DISTINCT season, league_id, team, (SELECT min(gw) - 1 FROM settled_sides) AS gw,
        1500::DOUBLE AS rating_before, 1500::DOUBLE AS rating_after
    FROM settled_sides
    UNION ALL
    SELECT r.season, r.league_id, r.team, r.gw + 1, r.rating_after,
        r.rating_after + coalesce(32 * (
            (sign(points_difference) + 1) / 2
            - 1 / (1 + pow(10, (o.rating_after - r.rating_after) / 400))
        ), 0)
    FROM ratings r
    LEFT JOIN settled_sides s
        ON s.season = r.season AND s.league_id = r.league_id AND s.team = r.team AND s.gw = r.gw + 1
    LEFT JOIN ratings o ON o.season = r.season AND o.league_id = r.league_id AND o.team = s.opponent
    WHERE r.gw < (SELECT max(gw) FROM settled_sides)
)
SELECT * FROM ratings SEMI JOIN settled_sides USING (season, league_id, team, gw)
