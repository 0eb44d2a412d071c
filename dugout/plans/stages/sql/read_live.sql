-- uses: live_fixtures
SELECT season, gw, fetch_id, element_id, coalesce(len(fixtures), 0)::INT AS fixtures
FROM live_fixtures
WHERE verdict = 'current'
