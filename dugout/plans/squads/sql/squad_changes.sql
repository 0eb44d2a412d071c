-- uses: picks_once
WITH steps AS (
    SELECT *, lag(gw) OVER (PARTITION BY season, league_id, entry_id ORDER BY gw) AS previous_gw
    FROM (SELECT DISTINCT season, league_id, entry_id, gw FROM picks_once)
    QUALIFY previous_gw IS NOT NULL
), moves AS (
    SELECT s.season, s.league_id, s.entry_id, s.gw, element, previous_gw,
        if(max(k.gw) = max(s.gw), 'in', 'out') AS direction
    FROM (SELECT *, unnest([previous_gw, gw]) AS compared FROM steps) s
    JOIN picks_once k ON k.season = s.season AND k.league_id = s.league_id
        AND k.entry_id = s.entry_id AND k.gw = compared
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT *, EXISTS (
    SELECT 1 FROM transfer_requests r
    WHERE r.season = m.season AND r.league_id = m.league_id AND entry = entry_id AND result = 'a'
        AND event > previous_gw AND event <= gw
        AND element = if(direction = 'in', element_in, element_out)
) AS explained
FROM moves m
