-- uses: ranking_of_ingest_csv_exports
WITH rolled AS (
    SELECT camis, export_date,
        first((dba, boro, latitude, longitude)::STRUCT(
            dba VARCHAR, boro VARCHAR, lat DOUBLE, lng DOUBLE) ORDER BY age) AS newest,
        first(grade ORDER BY grade_date DESC, age) FILTER (grade <> '') AS shown,
        count(*) AS entries,
        count(*) FILTER (critical_flag = 'Critical') AS critical_entries
    FROM ranking_of_ingest_csv_exports
    WHERE export_date = (SELECT max(export_date) FROM export_files)
    GROUP BY camis, export_date
)
SELECT camis, export_date, coalesce(replace(newest.dba, '**', ''), '') AS name,
    coalesce(shown, 'N/A') AS grade_label,
    if(shown IN ('A', 'B', 'C'), shown, 'pending') || '.jpeg' AS badge,
    if(newest.lat IS NULL OR newest.lng IS NULL, centroid_lat, newest.lat) AS lat,
    if(newest.lat IS NULL OR newest.lng IS NULL, centroid_lng, newest.lng) AS lng,
    entries, critical_entries
FROM rolled LEFT JOIN centroids ON newest.boro = centroids.boro
