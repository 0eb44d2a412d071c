-- uses: lines_once
SELECT season, gw, element_id AS element, fixture_seq, stat, points, value FROM lines_once
