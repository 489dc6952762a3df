WITH objects AS (
    SELECT place_id, if(try(json_type(body)) = 'OBJECT', body, '{}') AS body FROM place_documents
),
members AS (
    SELECT place_id, key, last(value ORDER BY id) AS value
    FROM objects, json_each(body)
    GROUP BY place_id, key
    UNION ALL
    SELECT place_id, '[0]', body -> '$.location.coordinates[0]' FROM objects
    UNION ALL
    SELECT place_id, '[1]', body -> '$.location.coordinates[1]' FROM objects
),
typed AS (
    SELECT place_id, key,
        CASE WHEN json_type(value) = 'VARCHAR' THEN nullif(value ->> '$', '') END AS text,
        CASE WHEN isfinite(try_cast(value ->> '$' AS DOUBLE)) AND regexp_full_match(
            value ->> '$', ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(value ->> '$' AS DOUBLE) END AS number
    FROM members
)
SELECT place_id, camis,
    map_from_entries(list((key, text))) AS texts,
    map_from_entries(list((key, number))) AS numbers
FROM place_documents JOIN typed USING (place_id)
GROUP BY place_id, camis
