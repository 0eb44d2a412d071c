-- uses: valued_transfers
SELECT season, league_id, id, element_out::BIGINT AS element_out, total_points_out
FROM valued_transfers
