-- uses: scored_picks, requests_once
WITH traced AS (
    SELECT k.*,
        CASE
            WHEN kind = 'w' THEN 'waiver'
            WHEN kind = 'f' THEN 'free_agent'
            WHEN r.src_pos IS NULL AND c.src_pos IS NOT NULL THEN 'draft'
            ELSE 'other'
        END AS source
    FROM scored_picks k
    LEFT JOIN requests_once r ON r.season = k.season AND r.league_id = k.league_id
        AND r.entry = entry_id AND element_in = k.element AND result = 'a' AND event <= gw
    LEFT JOIN draft_choices c ON c.season = k.season AND c.league_id = k.league_id
        AND c.entry = entry_id AND c.element = k.element
    WHERE started
    QUALIFY row_number() OVER (
        PARTITION BY k.season, k.league_id, entry_id, gw, k.element
        ORDER BY event DESC, r.src_pos DESC
    ) = 1
)
SELECT season, league_id, entry_id, source, count(*) AS starts,
    count(DISTINCT element) AS player_count, sum(points)::BIGINT AS points
FROM traced
GROUP BY ALL
