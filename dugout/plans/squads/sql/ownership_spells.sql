-- uses: scored_picks
WITH numbered AS (
    SELECT *, dense_rank() OVER (own ORDER BY gw) AS week_no, max(gw) OVER own AS latest
    FROM scored_picks WINDOW own AS (PARTITION BY season, league_id, entry_id)
), marked AS (
    SELECT *, lag(week_no) OVER held IS DISTINCT FROM week_no - 1 AS arrives
    FROM numbered WINDOW held AS (PARTITION BY season, league_id, entry_id, element ORDER BY gw)
), spelled AS (
    SELECT *, max(gw) FILTER (arrives) OVER held AS first_gw
    FROM marked WINDOW held AS (PARTITION BY season, league_id, entry_id, element ORDER BY gw)
)
SELECT season, league_id, entry_id, element, first_gw, max(gw) AS last_gw, count(*) AS weeks,
    count(*) FILTER (started) AS starts, sum(if(started, points, 0))::BIGINT AS points,
    max(gw) = max(latest) AS is_open
FROM spelled
GROUP BY ALL
