WITH objects AS (
    SELECT document_id, if(try(json_type(body)) = 'OBJECT', body, NULL) AS body FROM store_documents
),
members AS (
    SELECT document_id, key AS field, last(CASE
        WHEN value::VARCHAR = '{"$numberDouble":"NaN"}' THEN 'nan'
        WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END ORDER BY id) AS json_type
    FROM objects, json_each(body)
    GROUP BY document_id, key
),
fields AS (
    SELECT field, (SELECT count(body) FROM objects) - count(*) AS absent,
        list_sort(list(DISTINCT json_type) FILTER (json_type NOT IN ('null', 'nan'))) AS kinds
    FROM members
    GROUP BY field
)
SELECT field, json_type, count(*) AS documents, absent, CASE
    WHEN coalesce(len(kinds), 0) = 0 THEN 'null'
    WHEN len(kinds) = 1 THEN kinds[1]
    WHEN kinds = ['double', 'integer'] THEN 'double'
    ELSE 'string' END AS merged_type
FROM members JOIN fields USING (field)
GROUP BY ALL
