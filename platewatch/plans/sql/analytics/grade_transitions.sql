-- uses: inspection_visits, restaurants
WITH steps AS (
    SELECT camis, grade AS from_grade, lead(grade) OVER by_date AS to_grade,
        lead(inspection_date) OVER by_date - inspection_date AS days
    FROM inspection_visits
    WHERE grade IN ('A', 'B', 'C')
    WINDOW by_date AS (PARTITION BY camis ORDER BY inspection_date)
)
SELECT boro, from_grade, to_grade, count(*) AS transitions, count(DISTINCT camis) AS restaurants,
    count(*) / sum(count(*)) OVER (PARTITION BY boro, from_grade) AS share, avg(days) AS mean_days
FROM steps JOIN restaurants USING (camis)
WHERE to_grade IS NOT NULL
GROUP BY boro, from_grade, to_grade
