-- uses: cited, visit_rows
WITH worded AS (
    SELECT violation_code, violation_description, count(DISTINCT (camis, inspection_date)) AS visits
    FROM visit_rows
    WHERE NOT contains(violation_description, 'NaN')
    GROUP BY violation_code, violation_description
),
usual AS (
    SELECT violation_code, count(*) AS wordings,
        first(violation_description ORDER BY visits DESC, violation_description) AS description
    FROM worded
    GROUP BY violation_code
)
SELECT violation_code, description, coalesce(usual.wordings, 0) AS wordings, count(*) AS citations,
    count(*) FILTER (critical) AS critical_citations, count(DISTINCT camis) AS restaurants,
    min(inspection_date) AS first_cited, max(inspection_date) AS last_cited
FROM cited LEFT JOIN usual USING (violation_code)
GROUP BY ALL
