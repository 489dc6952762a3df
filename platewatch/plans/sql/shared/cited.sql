-- uses: visit_rows
SELECT camis, inspection_date, violation_code,
    count(*) FILTER (critical_flag = 'Critical') > 0 AS critical
FROM visit_rows
WHERE NOT contains(violation_code, 'NaN')
GROUP BY camis, inspection_date, violation_code
