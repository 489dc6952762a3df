-- uses: cited, inspection_visits
WITH numbered AS (
    SELECT *, visit_number - row_number() OVER (
        PARTITION BY camis, violation_code ORDER BY visit_number) AS run
    FROM cited
    JOIN (
        SELECT *, count(*) OVER (PARTITION BY camis) AS all_visits FROM inspection_visits
    ) USING (camis, inspection_date)
)
SELECT camis, violation_code, min(inspection_date) AS first_date, max(inspection_date) AS last_date,
    count(*) AS visits, count(*) FILTER (critical) AS critical_visits,
    max(visit_number) = all_visits AS still_open
FROM numbered
GROUP BY camis, violation_code, run, all_visits
HAVING count(*) >= 2
