-- uses: player_week_totals
SELECT * EXCLUDE (played), if(played = 1, 'yes', 'no') AS minutes_played FROM player_week_totals
