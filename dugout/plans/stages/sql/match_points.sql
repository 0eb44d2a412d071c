-- uses: match_sides
SELECT * FROM match_sides
