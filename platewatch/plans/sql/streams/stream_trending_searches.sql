-- uses: routed_requests
SELECT requested_at::DATE - back::INTEGER AS week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, term)::INTEGER AS position,
    term, count(*) AS requests
FROM routed_requests, range(7) days(back)
WHERE term <> ''
GROUP BY week_start, term
QUALIFY position <= 10
