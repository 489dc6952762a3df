-- uses: inspection_visits, restaurants
WITH latest AS (
    SELECT camis, max(inspection_date) AS last_visit
    FROM inspection_visits
    WHERE inspection_date <= DATE '2025-01-01'
    GROUP BY camis
)
SELECT camis, dba, boro, grade, last_visit, (DATE '2025-01-01' - last_visit)::INTEGER AS days_since,
    if(last_visit IS NULL, 'never', 'overdue') AS reason,
    row_number() OVER (PARTITION BY boro ORDER BY last_visit NULLS FIRST, camis) AS position
FROM restaurants LEFT JOIN latest USING (camis)
WHERE camis IS NOT NULL AND (last_visit IS NULL OR days_since > 365)
