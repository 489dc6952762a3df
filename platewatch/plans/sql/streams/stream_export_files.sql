-- uses: ingest_csv_exports, csv_records
SELECT f.file_id, f.export_date, count(s.file_id) AS accepted,
    (SELECT count(*) FROM csv_records c WHERE c.file_id = f.file_id AND broken) AS rejected,
    count(DISTINCT camis) AS restaurants, max(inspection_date) AS newest_inspection
FROM export_files f LEFT JOIN ingest_csv_exports s ON f.file_id = s.file_id
GROUP BY f.file_id, f.export_date
