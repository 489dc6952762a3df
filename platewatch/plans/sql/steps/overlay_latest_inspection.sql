-- uses: build_restaurants, latest_inspection
SELECT r.* EXCLUDE (grade, grade_date, history_size),
    coalesce(l.grade, r.grade) AS grade, coalesce(l.grade_date, r.grade_date) AS grade_date,
    inspection_date, inspection_type, action, score, critical_flag
FROM build_restaurants r JOIN latest_inspection l ON r.camis IS NOT DISTINCT FROM l.camis
