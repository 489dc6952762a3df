-- uses: cleaned_feed
SELECT sent_at::DATE AS sent_date, boro, count(*) AS updates,
    count(*) FILTER (critical_flag = 'Critical') AS critical_updates,
    count(DISTINCT camis) FILTER (critical_flag = 'Critical') AS critical_restaurants,
    max(score) AS worst_score
FROM cleaned_feed
GROUP BY sent_date, boro
