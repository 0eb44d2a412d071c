-- uses: picks_once
WITH held AS (
    SELECT season, gw, element, count(*) AS owners, count(*) FILTER (position <= 11) AS starters,
        count(DISTINCT league_id) AS leagues
    FROM picks_once GROUP BY ALL
), weeks AS (
    SELECT season, gw, count(DISTINCT league_id) AS active FROM picks_once GROUP BY ALL
)
SELECT h.*, h.leagues / w.active AS owned_share, h.starters / h.owners AS start_share,
    if(earlier.gw IS NULL, NULL, h.owners - coalesce(was.owners, 0)) AS owners_change
FROM held h
JOIN weeks w ON w.season = h.season AND w.gw = h.gw
LEFT JOIN weeks earlier ON earlier.season = h.season AND earlier.gw = h.gw - 1
LEFT JOIN held was ON was.season = h.season AND was.gw = h.gw - 1 AND was.element = h.element
