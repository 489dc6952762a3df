-- uses: restaurants, latest_scores
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY upper(nta), cuisine) AS alike
    FROM restaurants LEFT JOIN latest_scores USING (camis)
    WHERE camis IS NOT NULL
)
SELECT nta_code, nta_name, count(camis) AS restaurants,
    count(camis) FILTER (grade = 'A') AS grade_a,
    count(camis) FILTER (grade = 'B') AS grade_b,
    count(camis) FILTER (grade = 'C') AS grade_c,
    count(camis) FILTER (grade = 'Z' OR grade IS NULL) AS pending,
    grade_a / nullif(grade_a + grade_b + grade_c, 0) AS a_share,
    median(score) AS median_score,
    first(cuisine ORDER BY alike DESC, cuisine) FILTER (cuisine <> '') AS top_cuisine
FROM neighborhoods LEFT JOIN members ON upper(nta) = upper(nta_code)
GROUP BY nta_code, nta_name
