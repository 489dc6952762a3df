-- uses: ranked
SELECT camis, row_number() OVER (PARTITION BY camis ORDER BY age) AS position,
    inspection_date, grade_date, grade, score, violation_code, violation_description, action,
    critical_flag, inspection_type
FROM ranked
