-- uses: clean_inspections, cleaned_feed
WITH loaded AS (
    SELECT *, to_json((camis, inspection_date, inspection_type, violation_code)) AS row_key
    FROM clean_inspections
),
winners AS (
    SELECT *, to_json((camis, inspection_date, inspection_type, violation_code)) AS row_key
    FROM cleaned_feed
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (row_key), NULL::BIGINT AS update_id, 'kept' AS status
FROM loaded ANTI JOIN winners USING (row_key)
UNION ALL BY NAME
SELECT * EXCLUDE (row_key, sent_at),
    if(row_key IN (SELECT row_key FROM loaded), 'replaced', 'inserted') AS status
FROM winners
