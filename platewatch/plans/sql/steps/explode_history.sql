-- uses: restaurants, violation_history
SELECT r.camis, dba, shown_grade AS latest_grade, r.grade_date AS latest_grade_date,
    h.* EXCLUDE (camis)
FROM restaurants r JOIN violation_history h ON r.camis IS NOT DISTINCT FROM h.camis
