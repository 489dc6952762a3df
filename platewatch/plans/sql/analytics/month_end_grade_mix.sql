-- uses: inspection_visits, restaurants
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(inspection_date)), max(inspection_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM inspection_visits
),
held AS (
    SELECT month_end, camis, arg_max(grade, inspection_date) AS grade
    FROM months JOIN inspection_visits ON inspection_date <= month_end
    GROUP BY month_end, camis
)
SELECT month_end, boro, held.grade, count(*) AS restaurants,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, boro) AS share
FROM held JOIN restaurants USING (camis)
GROUP BY month_end, boro, held.grade
