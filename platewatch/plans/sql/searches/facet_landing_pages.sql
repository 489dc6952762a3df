-- uses: restaurants, list_cards
SELECT page_borough, page_cuisine, page_grade,
    row_number() OVER (
        PARTITION BY page_borough, page_cuisine, page_grade ORDER BY r.camis) AS position,
    r.camis, name, grade_label, badge
FROM (SELECT boro FROM centroids UNION ALL SELECT NULL) boroughs(page_borough),
    unnest(['ITALIAN', 'JAPANESE', 'INDIAN', 'AMERICAN', 'CHINESE', 'MEXICAN', NULL])
        cuisines(page_cuisine),
    unnest(['A', 'B', 'C', 'Z', NULL]) grades(page_grade),
    restaurants r JOIN list_cards c ON r.camis IS NOT DISTINCT FROM c.camis
WHERE (page_borough IS NULL OR page_borough = r.boro)
    AND (page_cuisine IS NULL OR page_cuisine = r.cuisine)
    AND (page_grade IS NULL OR page_grade = coalesce(r.grade, 'Z'))
QUALIFY position <= 200
