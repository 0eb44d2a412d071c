-- uses: named_transfers
SELECT season, element_out, element_in, league_id, entry, event, kind, result, id, name_in, name_out
FROM named_transfers
