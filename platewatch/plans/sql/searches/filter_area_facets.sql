-- uses: request_matches
WITH asked AS (
    SELECT request_id, nullif(zipcode, '') AS zip, (
        SELECT min(upper(nta_code)) FROM neighborhoods
        WHERE upper(nta_name) = upper(nullif(neighborhood, ''))) AS nta_code
    FROM search_requests
    WHERE neighborhood <> '' OR zipcode <> ''
),
tested AS (
    SELECT *, (nta_code IS NULL OR upper(nta) = nta_code) AND (zip IS NULL OR zipcode = zip) AS kept
    FROM asked LEFT JOIN request_matches USING (request_id)
)
SELECT request_id, nta_code, count(position) AS matches_before,
    count(position) FILTER (kept) AS matches, min(camis) FILTER (kept) AS first_camis
FROM tested
GROUP BY request_id, nta_code
