-- uses: judged_fetches
WITH documents AS (
    SELECT is_now, season, league_id, feed, entry_id, gw, element_id,
        first(doc ORDER BY fetched_at DESC, fetch_id DESC) AS doc
    FROM judged_fetches, (VALUES (false), (true)) AS states(is_now)
    WHERE judged_fetches.doc IS NOT NULL AND (is_now OR year(fetched_at) <= season)
    GROUP BY ALL
), owners AS (
    SELECT is_now, season, league_id, list(feed) AS feeds,
        count(*) FILTER (feed = 'live' AND gw BETWEEN 1 AND 38) AS weeks,
        list_sort(list(to_json((feed, entry_id, gw, element_id, doc))::VARCHAR)) AS content
    FROM documents GROUP BY is_now, season, league_id
), complete AS (
    SELECT is_now, season, l.league_id, l.content || s.content AS content
    FROM owners l JOIN owners s USING (is_now, season)
    WHERE s.league_id IS NULL AND s.weeks = 38 AND list_has_all(s.feeds, ['catalogue', 'classic'])
        AND list_has_all(l.feeds, ['details', 'choices', 'transactions'])
)
SELECT season, league_id,
    CASE WHEN now.content IS NULL THEN 'failed' WHEN before.content IS NULL THEN 'added'
        WHEN now.content = before.content THEN 'kept' ELSE 'rebuilt' END AS action
FROM (SELECT DISTINCT season, league_id FROM league_payloads)
LEFT JOIN (FROM complete WHERE is_now) now USING (season, league_id)
LEFT JOIN (FROM complete WHERE NOT is_now) before USING (season, league_id)
