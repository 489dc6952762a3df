-- uses: visit_rows
SELECT camis, inspection_date, row_number() OVER by_date AS visit_number,
    (inspection_date - lag(inspection_date) OVER by_date)::INTEGER AS days_since_previous,
    count(DISTINCT violation_code) FILTER (NOT contains(violation_code, 'NaN')) AS citations,
    count(DISTINCT violation_code) FILTER (
        NOT contains(violation_code, 'NaN') AND critical_flag = 'Critical') AS critical_citations,
    max(score) AS score,
    first(grade ORDER BY age) FILTER (grade <> '') AS grade
FROM visit_rows
GROUP BY camis, inspection_date
WINDOW by_date AS (PARTITION BY camis ORDER BY inspection_date)
