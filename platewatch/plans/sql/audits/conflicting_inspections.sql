-- uses: visit_rows
SELECT camis, inspection_date, inspection_type, count(*) AS row_count,
    concat_ws(',',
        CASE WHEN count(DISTINCT action) > 1 THEN 'action' END,
        CASE WHEN count(DISTINCT score) > 1 THEN 'score' END,
        CASE WHEN count(DISTINCT grade) > 1 THEN 'grade' END,
        CASE WHEN count(DISTINCT grade_date) > 1 THEN 'grade_date' END) AS fields,
    min(score) AS min_score, max(score) AS max_score
FROM visit_rows
GROUP BY camis, inspection_date, inspection_type
HAVING fields <> ''
