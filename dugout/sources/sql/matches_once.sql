-- The stored matches without repeated deliveries.
SELECT DISTINCT * FROM league_matches
