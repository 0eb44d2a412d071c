-- The choices that have a round and a pick, counted through by their league's size.
-- uses: choices_once
SELECT *,
    (round - 1)::BIGINT * max(pick) OVER (PARTITION BY season, league_id) + pick AS overall_pick
FROM choices_once
WHERE round IS NOT NULL AND pick IS NOT NULL
