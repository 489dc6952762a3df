-- All that a restaurant's card, pin and report show, from its ranked and labeled rows.
WITH rolled AS (
    SELECT camis,
        first(COLUMNS('^(dba|boro|building|street|zipcode|cuisine|l.*itude)$') ORDER BY age) AS "\0",
        coalesce(first(grade ORDER BY grade_date DESC, age) FILTER (grade <> ''), 'N/A') AS shown,
        coalesce(first(grade ORDER BY age) FILTER (grade IS NOT NULL), '') AS known,
        list((date_label, action_label, code_label, description_label, flag_label, score_label,
            type_label) ORDER BY age) AS report,
        count(*) AS entries,
        count(*) FILTER (is_critical) AS critical_entries
    FROM input
    GROUP BY camis
)
SELECT camis, coalesce(replace(dba, '**', ''), '') AS name, shown AS grade_label,
    if(latitude IS NULL OR longitude IS NULL, centroid_lat, latitude) AS lat,
    if(latitude IS NULL OR longitude IS NULL, centroid_lng, longitude) AS lng,
    entries, critical_entries,
    to_json((dba, coalesce(boro, ''), building, street, coalesce(zipcode, ''), coalesce(cuisine, ''),
        shown, known, lat, lng, latitude + longitude IS NULL, report)) AS everything
FROM rolled LEFT JOIN centroids USING (boro)
