-- uses: inspection_visits
WITH graded AS (
    SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date)
        - row_number() OVER (PARTITION BY camis, grade ORDER BY inspection_date) AS run
    FROM inspection_visits
    WHERE grade IS NOT NULL
),
periods AS (
    SELECT camis, grade, min(inspection_date) AS valid_from,
        max(inspection_date) AS last_confirmed, count(*) AS visits
    FROM graded
    GROUP BY camis, grade, run
)
SELECT camis, valid_from, lead(valid_from) OVER by_date AS valid_to, grade,
    lag(grade) OVER by_date AS previous_grade, last_confirmed, visits,
    (valid_to - valid_from)::INTEGER AS days_held
FROM periods
WINDOW by_date AS (PARTITION BY camis ORDER BY valid_from)
