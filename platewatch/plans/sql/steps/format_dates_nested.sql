-- uses: violation_history
SELECT * REPLACE (
    strftime(inspection_date, '%d-%m-%Y') AS inspection_date,
    strftime(grade_date, '%d-%m-%Y') AS grade_date)
FROM violation_history
