-- uses: known_score_lines
SELECT *, if(stat = 'minutes' AND value > 0, 1, 0) AS played FROM known_score_lines
