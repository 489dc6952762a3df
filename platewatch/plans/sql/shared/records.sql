SELECT camis,
    first(COLUMNS('^(dba|boro|building|street|zipcode|phone|cuisine|nta)$') ORDER BY age) AS "\0",
    first(latitude ORDER BY age) AS latitude,
    first(longitude ORDER BY age) AS longitude,
    first(grade ORDER BY age) FILTER (grade IS NOT NULL) AS grade,
    first(grade_date ORDER BY age) FILTER (grade_date IS NOT NULL) AS grade_date,
    count(*) AS history_size
FROM input
GROUP BY camis
