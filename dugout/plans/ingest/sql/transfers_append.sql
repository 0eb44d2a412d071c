-- uses: requests_once, read_transactions
SELECT *, true AS is_new
FROM read_transactions ANTI JOIN requests_once USING (season, league_id, src_pos)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at), false AS is_new FROM requests_once
