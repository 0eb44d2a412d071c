WITH RECURSIVE lineups AS (
    SELECT season, league_id, entry_id, gw, list(DISTINCT element) AS squad
    FROM lineup_picks WHERE gw BETWEEN 1 AND 38 GROUP BY ALL
), bases AS (
    FROM lineups
    UNION ALL
    SELECT season, league_id, entry, 0, list(DISTINCT element) FROM draft_choices GROUP BY ALL
), weeks AS (
    SELECT season, league_id, unnest(range(min(gw), max(gw) + 1))::INT AS gw
    FROM lineups GROUP BY season, league_id
), gaps AS (
    SELECT DISTINCT season, league_id, entry_id, gw, (
        SELECT coalesce(max(l.gw), 0) FROM lineups l
        WHERE (l.season, l.league_id, l.entry_id) = (e.season, e.league_id, e.entry_id) AND l.gw < w.gw
    ) AS base_gw
    FROM league_entries e JOIN weeks w USING (season, league_id)
    ANTI JOIN lineups USING (season, league_id, entry_id, gw)
    WHERE entry_id IS NOT NULL
), applied AS (
    SELECT g.*, element_in, element_out, row_number() OVER (
        PARTITION BY g.season, g.league_id, entry_id, gw ORDER BY event, src_pos
    ) AS step
    FROM gaps g JOIN (SELECT DISTINCT * FROM transfer_requests) r
        ON g.season = r.season AND g.league_id = r.league_id AND entry_id = entry
    WHERE result = 'a' AND event > base_gw AND event <= gw
), replayed AS (
    SELECT g.*, 0::BIGINT AS step, coalesce(squad, []) AS squad, []::BIGINT[] AS signed
    FROM gaps g LEFT JOIN bases b ON g.season = b.season AND g.league_id = b.league_id
        AND g.entry_id = b.entry_id AND base_gw = b.gw
    UNION ALL
    SELECT season, league_id, entry_id, gw, base_gw, a.step,
        list_distinct(list_append([held FOR held IN squad IF held != element_out], element_in)),
        list_append(signed, element_in)
    FROM replayed r JOIN applied a USING (season, league_id, entry_id, gw, base_gw)
    WHERE a.step = r.step + 1
), afterwards AS (
    FROM replayed QUALIFY step = max(step) OVER (PARTITION BY season, league_id, entry_id, gw)
)
SELECT season, league_id, entry_id, gw, element, base_gw,
    CASE WHEN list_contains(signed, element) THEN 'request' WHEN base_gw = 0 THEN 'draft'
        ELSE 'lineup' END AS origin
FROM (SELECT *, unnest(squad) AS element FROM afterwards)
