-- The stored draft choices without repeated deliveries.
SELECT DISTINCT * FROM draft_choices
