-- uses: terms, term_matches
SELECT term, route, requests, count(*) FILTER (routed) AS routed_matches,
    count(*) FILTER (by_text) AS text_matches, count(*) FILTER (by_text AND NOT routed) AS hidden
FROM terms LEFT JOIN term_matches USING (term)
WHERE term <> '' AND route <> 'text'
GROUP BY term, route, requests
