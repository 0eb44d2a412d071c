-- uses: live_lines
SELECT season, gw, element_id, fixture_seq, src_pos, name, points, value, stat
FROM live_lines
WHERE verdict = 'current'
