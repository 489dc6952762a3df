SELECT * EXCLUDE (missing),
    coalesce(inspection_date::VARCHAR, missing) AS date_label,
    coalesce(action, missing) AS action_label,
    if(NOT contains(violation_code, 'NaN'), violation_code, missing) AS code_label,
    CASE WHEN NOT contains(violation_description, 'NaN') THEN violation_description
        WHEN contains(action, 'No violations') THEN 'No Violations Recorded'
        ELSE missing END AS description_label,
    coalesce(critical_flag, missing) AS flag_label,
    coalesce(score::VARCHAR, missing) AS score_label,
    coalesce(inspection_type, missing) AS type_label,
    coalesce(critical_flag = 'Critical', false) AS is_critical
FROM (SELECT *, 'This Data is Not Available yet' AS missing FROM input)
