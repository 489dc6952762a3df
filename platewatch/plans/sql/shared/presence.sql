SELECT * EXCLUDE (
        camis, dba, boro, building, street, zipcode, phone, cuisine, inspection_date, action,
        violation_code, violation_description, critical_flag, score, grade, grade_date,
        inspection_type, latitude, longitude, nta),
    list_filter([COLUMNS([
        'camis', 'dba', 'boro', 'building', 'street', 'zipcode', 'phone', 'cuisine',
        'inspection_date', 'action', 'violation_code', 'violation_description', 'critical_flag',
        'score', 'grade', 'grade_date', 'inspection_type', 'latitude', 'longitude', 'nta'
    ])::VARCHAR], lambda cell: cell NOT IN (
        '', 'NaN', 'nan', '-NaN', '-nan', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A',
        'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))[1] AS "\0"
FROM input
