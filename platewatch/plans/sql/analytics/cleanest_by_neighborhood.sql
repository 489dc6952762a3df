-- uses: restaurants, inspection_visits
WITH recent AS (
    FROM inspection_visits
    WHERE score >= 0
    QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC) <= 3
),
means AS (
    SELECT camis, avg(score) AS mean_score, count(*)::INTEGER AS scored_visits
    FROM recent
    GROUP BY camis
)
SELECT nta_code,
    row_number() OVER (
        PARTITION BY nta_code ORDER BY mean_score, scored_visits DESC, camis)::INTEGER AS position,
    nta_name, camis, dba, mean_score, scored_visits
FROM restaurants JOIN means USING (camis) JOIN neighborhoods ON upper(nta) = upper(nta_code)
WHERE grade = 'A'
QUALIFY position <= 10
