-- uses: csv_records
SELECT file_id, export_date,
    cells[list_position(header, 'CAMIS')] AS camis,
    cells[list_position(header, 'DBA')] AS dba,
    cells[list_position(header, 'BORO')] AS boro,
    cells[list_position(header, 'BUILDING')] AS building,
    cells[list_position(header, 'STREET')] AS street,
    cells[list_position(header, 'ZIPCODE')] AS zipcode,
    cells[list_position(header, 'PHONE')] AS phone,
    cells[list_position(header, 'CUISINE DESCRIPTION')] AS cuisine,
    cells[list_position(header, 'INSPECTION DATE')] AS inspection_date,
    cells[list_position(header, 'ACTION')] AS action,
    cells[list_position(header, 'VIOLATION CODE')] AS violation_code,
    cells[list_position(header, 'VIOLATION DESCRIPTION')] AS violation_description,
    cells[list_position(header, 'CRITICAL FLAG')] AS critical_flag,
    cells[list_position(header, 'SCORE')] AS score,
    cells[list_position(header, 'GRADE')] AS grade,
    cells[list_position(header, 'GRADE DATE')] AS grade_date,
    cells[list_position(header, 'INSPECTION TYPE')] AS inspection_type,
    cells[list_position(header, 'Latitude')] AS latitude,
    cells[list_position(header, 'Longitude')] AS longitude,
    cells[list_position(header, 'NTA')] AS nta
FROM csv_records
WHERE NOT broken
