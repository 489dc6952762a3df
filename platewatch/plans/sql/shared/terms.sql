-- uses: routed_requests
SELECT term, route, count(*) AS requests FROM routed_requests GROUP BY term, route
