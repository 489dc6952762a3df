SELECT * REPLACE (
    try_cast(regexp_extract(camis, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS camis,
    regexp_replace(zipcode, '\.0$', '') AS zipcode,
    try_cast(regexp_extract(score, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS INTEGER) AS score,
    CASE WHEN regexp_full_match(latitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(latitude AS DOUBLE)) THEN try_cast(latitude AS DOUBLE)
    END AS latitude,
    CASE WHEN regexp_full_match(longitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(longitude AS DOUBLE)) THEN try_cast(longitude AS DOUBLE)
    END AS longitude)
FROM input
