-- uses: cited, inspection_visits, restaurants
WITH counted AS (
    SELECT cuisine, violation_code, count(*) AS citations, count(DISTINCT camis) AS restaurants
    FROM cited JOIN restaurants USING (camis)
    WHERE cuisine <> ''
    GROUP BY cuisine, violation_code
),
visited AS (
    SELECT cuisine, count(*) AS visits FROM inspection_visits JOIN restaurants USING (camis)
    GROUP BY cuisine
),
city AS (
    SELECT violation_code, count(*) / (SELECT count(*) FROM inspection_visits) AS city_rate
    FROM cited
    GROUP BY violation_code
)
SELECT cuisine,
    row_number() OVER (
        PARTITION BY cuisine ORDER BY citations DESC, violation_code)::INTEGER AS position,
    violation_code, citations, restaurants, citations / visits AS rate, rate / city_rate AS lift
FROM counted JOIN visited USING (cuisine) JOIN city USING (violation_code)
QUALIFY position <= 10
