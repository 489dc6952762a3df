SELECT * REPLACE (
    CASE WHEN regexp_full_match(inspection_date, '\d\d-\d\d-\d{4}') AND inspection_date[7:] > '0000'
        THEN try_strptime(inspection_date, '%d-%m-%Y')::DATE END AS inspection_date,
    CASE WHEN regexp_full_match(grade_date, '\d\d-\d\d-\d{4}') AND grade_date[7:] > '0000'
        THEN try_strptime(grade_date, '%d-%m-%Y')::DATE END AS grade_date)
FROM input
