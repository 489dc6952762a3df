-- uses: restaurants
SELECT camis, coalesce(replace(dba, '**', ''), '') AS name,
    coalesce(cuisine, '') AS cuisine, coalesce(boro, '') AS boro,
    concat_ws(' ', building, street) AS address, shown_grade,
    coalesce(nullif(shown_grade, ''), 'N/A') AS grade_label,
    if(shown_grade IN ('A', 'B', 'C'), shown_grade, 'pending') || '.jpeg' AS badge
FROM restaurants
