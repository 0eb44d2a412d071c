-- uses: valued_transfers
SELECT * FROM valued_transfers
