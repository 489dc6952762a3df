-- uses: ranking_of_ingest_csv_exports
WITH exported AS (
    SELECT export_date, camis,
        first(grade ORDER BY age) FILTER (grade IS NOT NULL) AS newest_grade,
        first([dba, boro, building, street, zipcode, phone, cuisine, nta,
            latitude::VARCHAR, longitude::VARCHAR] ORDER BY age) || [newest_grade] AS fields
    FROM ranking_of_ingest_csv_exports
    WHERE camis IS NOT NULL
    GROUP BY export_date, camis
),
steps AS (
    SELECT export_date AS later, lag(export_date) OVER (ORDER BY export_date) AS earlier
    FROM (SELECT DISTINCT export_date FROM export_files)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS export_date, camis,
    CASE WHEN a.fields IS NULL THEN 'added' WHEN b.fields IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN array_to_string(list_filter(
        ['dba', 'boro', 'building', 'street', 'zipcode', 'phone', 'cuisine', 'nta', 'latitude',
            'longitude', 'grade'],
        lambda name, i: a.fields[i] IS DISTINCT FROM b.fields[i]), ',') END AS changed_fields,
    a.newest_grade AS old_grade, b.newest_grade AS new_grade
FROM (FROM exported JOIN steps ON export_date = earlier) a
FULL JOIN (FROM exported JOIN steps ON export_date = later) b USING (later, camis)
WHERE a.fields IS DISTINCT FROM b.fields
