WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY season, element) AS squads,
        count(DISTINCT (league_id, entry)) OVER (PARTITION BY season) AS n
    FROM (SELECT DISTINCT season, league_id, entry, element FROM draft_choices)
    WHERE entry IS NOT NULL
)
SELECT season, a.element AS element_a, b.element AS element_b, count(*) AS together,
    a.squads AS squads_a, b.squads AS squads_b, count(*) * a.n / (a.squads * b.squads) AS lift
FROM members a JOIN members b USING (season, league_id, entry)
WHERE a.element < b.element
GROUP BY season, a.element, b.element, a.squads, b.squads, a.n
HAVING together >= 2 AND together >= a.n / 200
