-- uses: showing_of_labeling_of_ranked, showing_of_labeling_of_ranking_of_upsert_inspection_rows
SELECT site.* EXCLUDE (everything), earlier.grade_label AS old_grade_label,
    CASE WHEN earlier.everything IS NULL THEN 'added'
        WHEN earlier.everything::VARCHAR = site.everything::VARCHAR THEN 'unchanged'
        ELSE 'changed' END AS status
FROM showing_of_labeling_of_ranking_of_upsert_inspection_rows site
LEFT JOIN showing_of_labeling_of_ranked earlier ON site.camis IS NOT DISTINCT FROM earlier.camis
