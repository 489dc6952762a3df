-- uses: inspection_visits
SELECT camis, arg_max(score, inspection_date) AS score
FROM inspection_visits
WHERE score IS NOT NULL
GROUP BY camis
