-- uses: choices_once, picks_once
SELECT season, round, gw, count(*) AS observed, count(fetched_at) AS held,
    count(fetched_at) / count(*) AS held_share
FROM (SELECT *, entry AS entry_id FROM choices_once WHERE round IS NOT NULL)
JOIN (SELECT DISTINCT season, league_id, entry_id, gw FROM picks_once)
    USING (season, league_id, entry_id)
LEFT JOIN picks_once USING (season, league_id, entry_id, gw, element)
GROUP BY ALL
