-- uses: restaurants, violation_history
SELECT r.camis, h.* EXCLUDE (camis, position)
FROM restaurants r
LEFT JOIN (
    SELECT DISTINCT ON (camis) * FROM violation_history
    WHERE inspection_date IS NOT NULL
    ORDER BY position
) h ON r.camis IS NOT DISTINCT FROM h.camis
