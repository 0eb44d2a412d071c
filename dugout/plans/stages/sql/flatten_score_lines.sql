-- uses: live_lines
SELECT * EXCLUDE (verdict, fetch_id), fetch_id FROM live_lines WHERE verdict = 'current'
