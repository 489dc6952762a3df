-- uses: named, latest_scores, inspection_visits
SELECT name AS chain, count(DISTINCT camis) AS locations,
    count(DISTINCT camis) FILTER (named.grade = 'A') AS grade_a, count(inspection_date) AS visits,
    avg((critical_citations > 0)::INTEGER) AS critical_rate, max(s.score) AS worst_score,
    first(camis ORDER BY s.score DESC, camis) FILTER (s.score IS NOT NULL) AS worst_camis
FROM named LEFT JOIN latest_scores s USING (camis) LEFT JOIN inspection_visits USING (camis)
WHERE name <> ''
GROUP BY name
HAVING locations >= 3
