-- The stored score lines without repeated deliveries.
SELECT DISTINCT * FROM score_lines
