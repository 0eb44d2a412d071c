-- uses: weekly_standings
SELECT * FROM weekly_standings
