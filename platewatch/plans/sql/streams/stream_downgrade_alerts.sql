-- uses: cleaned_feed, restaurants, clean_inspections
SELECT DISTINCT f.camis, f.inspection_date, f.grade AS new_grade, r.grade AS old_grade,
    r.dba, r.boro
FROM cleaned_feed f JOIN restaurants r ON f.camis = r.camis
WHERE r.grade || '>' || f.grade IN ('A>B', 'A>C', 'B>C')
    AND f.inspection_date IS NOT NULL
    AND NOT EXISTS (
        FROM clean_inspections s WHERE s.camis = f.camis AND s.inspection_date >= f.inspection_date)
