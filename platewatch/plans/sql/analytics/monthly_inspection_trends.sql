-- uses: inspection_visits, restaurants
WITH months AS (
    SELECT boro, date_trunc('month', inspection_date)::DATE AS month_start, count(*) AS visits,
        count(DISTINCT camis) AS restaurants,
        count(*) FILTER (critical_citations > 0) AS critical_visits,
        count(*) FILTER (citations = 0) AS spotless_visits, avg(score) AS mean_score
    FROM inspection_visits JOIN restaurants USING (camis)
    GROUP BY boro, month_start
)
SELECT *, sum(critical_visits) OVER past_year / sum(visits) OVER past_year AS trailing_critical_rate
FROM months
WINDOW past_year AS (PARTITION BY boro ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
