-- uses: visit_rows
WITH states AS (
    SELECT camis, inspection_date,
        count(*) FILTER (regexp_matches(action, '(?i)\b(shut|closed)\b')) > 0 AS shut
    FROM visit_rows
    WHERE trim(action, ' ') <> ''
    GROUP BY camis, inspection_date
),
closures AS (
    SELECT *, (
        SELECT min(later.inspection_date) FROM states later
        WHERE later.camis = states.camis AND later.inspection_date > states.inspection_date
            AND NOT later.shut) AS reopened_on
    FROM states
    WHERE shut
)
SELECT camis, min(inspection_date) AS closed_on, reopened_on,
    (reopened_on - closed_on)::INTEGER AS days_closed, count(*) AS failed_visits
FROM closures
GROUP BY camis, reopened_on
