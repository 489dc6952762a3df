-- uses: restaurants, violation_history
SELECT r.camis, dba, shown_grade AS grade, strftime(r.grade_date, '%d-%m-%Y') AS grade_date,
    count(*) AS entries,
    count(*) - count(inspection_date) AS undated_entries,
    strftime(max(inspection_date), '%d-%m-%Y') AS newest_date,
    first(violation_description ORDER BY position) AS newest_description,
    strftime(min(inspection_date), '%d-%m-%Y') AS oldest_date
FROM restaurants r JOIN violation_history h ON r.camis IS NOT DISTINCT FROM h.camis
GROUP BY r.camis, dba, shown_grade, r.grade_date
