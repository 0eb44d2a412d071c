-- uses: scored_picks
WITH lineups AS (
    SELECT season, league_id, entry_id, gw,
        string_agg(element || ':' || started ORDER BY element) AS chosen
    FROM scored_picks GROUP BY ALL
), teams AS (
    SELECT season, league_id, entry_id, max(gw) AS last_gw,
        max(gw) FILTER (chosen IS DISTINCT FROM earlier) AS last_change_gw
    FROM (
        SELECT *, lag(chosen) OVER (PARTITION BY season, league_id, entry_id ORDER BY gw) AS earlier
        FROM lineups
    )
    GROUP BY ALL
)
SELECT *, greatest(last_gw - greatest(last_change_gw, last_request_gw), 0) AS idle_weeks,
    idle_weeks >= 6 AS abandoned
FROM (
    SELECT t.*, max(event) AS last_request_gw
    FROM teams t
    LEFT JOIN transfer_requests r
        ON r.season = t.season AND r.league_id = t.league_id AND entry = entry_id
    GROUP BY ALL
)
