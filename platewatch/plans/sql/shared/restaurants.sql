-- uses: build_restaurants, ranked
SELECT r.*, coalesce(issued.grade, r.grade) AS shown_grade
FROM build_restaurants r
LEFT JOIN (
    SELECT camis, first(grade ORDER BY grade_date DESC, age) AS grade
    FROM ranked
    WHERE grade <> ''
    GROUP BY camis
) issued ON r.camis IS NOT DISTINCT FROM issued.camis
