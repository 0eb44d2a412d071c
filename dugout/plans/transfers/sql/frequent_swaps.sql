-- uses: requests_once
SELECT season, element_out, element_in, count(*) AS requests,
    (sum(count(*)) OVER (PARTITION BY season))::BIGINT AS season_requests
FROM requests_once
GROUP BY season, element_out, element_in
QUALIFY requests >= season_requests / 2000
