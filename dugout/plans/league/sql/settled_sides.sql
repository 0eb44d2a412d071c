-- The sides of the finished matches that have both scores.
-- uses: match_sides
SELECT * FROM match_sides WHERE finished AND team_result <> 'Unknown'
