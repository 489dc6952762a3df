-- uses: ingest_csv_exports, csv_records
WITH loads AS (
    SELECT export_date,
        (SELECT count(*) FROM ingest_csv_exports s WHERE s.export_date = e.export_date) AS stored,
        (SELECT count(*) FROM csv_records c WHERE c.export_date = e.export_date AND broken) AS bad,
        (SELECT count(DISTINCT camis) FROM ingest_csv_exports s
         WHERE s.export_date = e.export_date) AS restaurants
    FROM (SELECT DISTINCT export_date FROM export_files) e
)
SELECT export_date, lag(stored, 1, 0) OVER (ORDER BY export_date) AS rows_before,
    stored AS rows_after, bad AS rejected, restaurants
FROM loads
