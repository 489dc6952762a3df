SELECT DISTINCT view_id, requested_at,
    try_cast(regexp_extract(camis_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS camis
FROM detail_requests
