-- uses: list_items
WITH seen AS (
    SELECT season, league_id, (item->>'id')::BIGINT AS team, fetched_at, fetch_id,
        coalesce(item->>'entry_name', 'Average') AS team_name
    FROM list_items WHERE feed = 'details' AND list = 'league_entries'
), marked AS (
    SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER w AS renamed
    FROM seen WINDOW w AS (PARTITION BY season, league_id, team ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, (sum(renamed::INT) OVER w)::INT AS version
    FROM marked WINDOW w AS (PARTITION BY season, league_id, team ORDER BY fetched_at, fetch_id)
)
SELECT season, league_id, team, version, team_name, count(*) AS sightings,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY season, league_id, team ORDER BY version) AS valid_to
FROM numbered
GROUP BY season, league_id, team, version, team_name
