-- uses: cited, inspection_visits, visit_rows
WITH coded AS (
    SELECT camis, inspection_date, score, critical_citations,
        coalesce(list(violation_code) FILTER (violation_code IS NOT NULL), []) AS codes,
        list(violation_code) FILTER (critical) AS critical_codes
    FROM inspection_visits LEFT JOIN cited USING (camis, inspection_date)
    GROUP BY ALL
),
failed AS (
    SELECT *, (
        SELECT min(later.inspection_date) FROM visit_rows later
        WHERE later.camis = coded.camis AND inspection_type = 'Re-inspection'
            AND later.inspection_date - coded.inspection_date BETWEEN 1 AND 120) AS followup_date
    FROM coded
    WHERE critical_citations > 0
)
SELECT a.camis, a.inspection_date, a.critical_citations, followup_date,
    if(b.camis IS NULL, NULL, len(list_intersect(a.critical_codes, b.codes))) AS persisting,
    a.critical_citations - persisting AS resolved,
    len(b.codes) - len(list_intersect(a.codes, b.codes)) AS new_codes,
    b.score::BIGINT - a.score AS score_change
FROM failed a LEFT JOIN coded b ON a.camis = b.camis AND followup_date = b.inspection_date
