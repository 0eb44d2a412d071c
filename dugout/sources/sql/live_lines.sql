-- Every score line in the usable scoring fetches.
-- uses: live_fixtures
WITH fixtures AS (
    SELECT * EXCLUDE (fixtures), generate_subscripts(fixtures, 1)::INT - 1 AS fixture_seq,
        json_extract(unnest(fixtures), '$[0][*]') AS lines
    FROM live_fixtures
), lines AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT - 1 AS src_pos,
        unnest(lines) AS line
    FROM fixtures
)
SELECT * EXCLUDE (line), line->>'name' AS name, (line->>'points')::INT AS points,
    (line->>'value')::INT AS value, line->>'stat' AS stat
FROM lines
