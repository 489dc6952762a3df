WITH termed AS (
    SELECT *, upper(regexp_replace(
        nullif(search, ''), '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g')) AS term
    FROM search_requests
)
SELECT *, CASE
    WHEN term IS NULL THEN 'none'
    WHEN regexp_full_match(term, '[0-9]+') THEN 'zip'
    WHEN EXISTS (FROM neighborhoods WHERE contains(upper(nta_name), term)) THEN 'neighborhood'
    ELSE 'text' END AS route
FROM termed
