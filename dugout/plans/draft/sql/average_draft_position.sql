-- uses: overall_picks
SELECT season, element, count(*) AS times_drafted,
    count(DISTINCT league_id) / any_value(drafts) AS drafted_share, min(overall_pick) AS earliest,
    max(overall_pick) AS latest, sum(overall_pick)::DOUBLE / count(*) AS mean_pick,
    median(overall_pick) AS median_pick,
    (row_number() OVER (PARTITION BY season ORDER BY mean_pick, element))::INT AS adp_rank
FROM overall_picks
JOIN (SELECT season, count(DISTINCT league_id) AS drafts FROM overall_picks GROUP BY ALL)
    USING (season)
GROUP BY season, element
