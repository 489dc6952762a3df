-- uses: detail_header, overlay_latest_inspection
SELECT h.* EXCLUDE (grade_label), coalesce(nullif(grade, ''), 'N/A') AS grade_label,
    if(grade IN ('A', 'B', 'C'), grade, 'pending') || '.jpeg' AS badge,
    grade_date::VARCHAR AS grade_date, inspection_date::VARCHAR AS inspection_date,
    inspection_type, action, score, critical_flag
FROM detail_header h JOIN overlay_latest_inspection o ON h.camis IS NOT DISTINCT FROM o.camis
