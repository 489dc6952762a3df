-- uses: routed_requests, request_matches
SELECT request_id, term, route, count(position) AS matches,
    count(*) FILTER (position <= 200) AS shown,
    min(camis) AS first_camis, max(camis) FILTER (position <= 200) AS last_camis
FROM routed_requests LEFT JOIN request_matches USING (request_id)
GROUP BY request_id, term, route
