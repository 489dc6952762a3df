-- uses: restaurants, ranked
SELECT r.camis, r.dba,
    f.grade AS filter_grade, f.inspection_date AS filter_inspected, f.grade_date AS filter_graded,
    s.grade AS shown_grade, s.inspection_date AS shown_inspected, s.grade_date AS shown_graded
FROM restaurants r
JOIN (SELECT DISTINCT ON (camis) * FROM ranked WHERE grade IS NOT NULL ORDER BY age) f
    ON r.camis IS NOT DISTINCT FROM f.camis
JOIN (SELECT DISTINCT ON (camis) * FROM ranked WHERE grade <> '' ORDER BY grade_date DESC, age) s
    ON r.camis IS NOT DISTINCT FROM s.camis
WHERE r.grade IS DISTINCT FROM r.shown_grade
