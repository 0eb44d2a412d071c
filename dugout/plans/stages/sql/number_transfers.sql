-- uses: named_transfers
SELECT * EXCLUDE (id, name_in, name_out), id FROM named_transfers
