-- Every fetch of both payload tables once, with its verdict. Only usable ones have a `doc`.
WITH fetches AS (
    SELECT *, count(*) AS deliveries
    FROM (
        SELECT 'league_payloads' AS source, * FROM league_payloads
        UNION ALL BY NAME
        SELECT 'season_payloads' AS source, * FROM season_payloads
    )
    GROUP BY ALL
), checked AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR body = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
        END AS defect
    FROM fetches
)
SELECT *,
    CASE WHEN defect IS NULL THEN body END AS doc,
    coalesce(defect, if(row_number() OVER newest = 1, 'current', 'superseded')) AS verdict
FROM checked
WINDOW newest AS (
    PARTITION BY source, feed, season, league_id, entry_id, gw, element_id, defect
    ORDER BY fetched_at DESC, fetch_id DESC
)
