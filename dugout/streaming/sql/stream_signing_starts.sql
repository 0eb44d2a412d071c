-- uses: requests_once, picks_once
SELECT r.season, r.league_id, src_pos, gw, entry, element_in, event, position
FROM requests_once r
JOIN picks_once k ON k.season = r.season AND k.league_id = r.league_id AND entry_id = entry
    AND element = element_in AND gw BETWEEN event AND event + 2
WHERE result = 'a' AND position <= 11
