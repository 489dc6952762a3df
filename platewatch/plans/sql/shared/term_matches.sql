-- uses: terms, restaurants
WITH tested AS (
    SELECT t.term, r.*,
        coalesce(contains(upper(dba), term) OR contains(upper(street), term)
            OR contains(upper(boro), term) OR contains(upper(cuisine), term), false) AS by_text,
        coalesce(CASE route
            WHEN 'none' THEN true
            WHEN 'zip' THEN zipcode = term
            WHEN 'neighborhood' THEN list_contains(codes, upper(nta))
            ELSE by_text END, false) AS routed
    FROM (
        SELECT *, (
            SELECT list(upper(nta_code)) FROM neighborhoods WHERE contains(upper(nta_name), term)
        ) AS codes
        FROM terms
    ) t, restaurants r
)
FROM tested WHERE by_text OR routed
