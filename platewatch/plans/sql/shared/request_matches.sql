-- uses: routed_requests, term_matches
SELECT q.request_id, m.camis, m.nta, m.zipcode,
    row_number() OVER (PARTITION BY q.request_id ORDER BY m.camis) AS position
FROM routed_requests q
JOIN term_matches m ON q.term IS NOT DISTINCT FROM m.term
WHERE routed
    AND (coalesce(q.borough, '') = '' OR upper(q.borough) = m.boro)
    AND (coalesce(q.cuisine, '') = '' OR upper(q.cuisine) = m.cuisine)
    AND (coalesce(q.grade, '') = '' OR upper(q.grade) = coalesce(m.grade, 'Z'))
