-- uses: picks_once
WITH shares AS (
    SELECT k.season, league_id, entry_id, team, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY k.season, league_id, entry_id) AS share
    FROM picks_once k JOIN players p ON p.season = k.season AND id = element
    WHERE position <= 11 AND team IS NOT NULL
    GROUP BY k.season, league_id, entry_id, team
)
SELECT s.season, league_id, entry_id, sum(n)::BIGINT AS starts, count(*) AS club_count,
    first(team ORDER BY n DESC, team) AS top_club,
    first(short_name ORDER BY n DESC, team) AS top_club_name, max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares s LEFT JOIN clubs c ON c.season = s.season AND c.id = team
GROUP BY ALL
