-- The stored picks without repeated deliveries.
SELECT DISTINCT * FROM lineup_picks
