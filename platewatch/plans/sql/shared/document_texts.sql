WITH documents AS (
    SELECT *, coalesce(try(json_type(body)) = 'OBJECT', false) AS readable FROM store_documents
),
members AS (
    SELECT document_id, key, last(CASE WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN value ->> '$' END ORDER BY id) AS text
    FROM documents, json_each(if(readable, body, '{}'))
    GROUP BY document_id, key
)
SELECT document_id, readable,
    m['CAMIS'] AS camis, m['DBA'] AS dba, m['BORO'] AS boro, m['BUILDING'] AS building,
    m['STREET'] AS street, m['ZIPCODE'] AS zipcode, m['PHONE'] AS phone,
    m['CUISINE DESCRIPTION'] AS cuisine, m['INSPECTION DATE'] AS inspection_date,
    m['ACTION'] AS action, m['VIOLATION CODE'] AS violation_code,
    m['VIOLATION DESCRIPTION'] AS violation_description, m['CRITICAL FLAG'] AS critical_flag,
    m['SCORE'] AS score, m['GRADE'] AS grade, m['GRADE DATE'] AS grade_date,
    m['INSPECTION TYPE'] AS inspection_type, m['Latitude'] AS latitude,
    m['Longitude'] AS longitude, m['NTA'] AS nta
FROM documents
LEFT JOIN (
    SELECT document_id, map_from_entries(list((key, text))) AS m FROM members GROUP BY document_id
) USING (document_id)
