-- uses: restaurants
WITH classed AS (
    SELECT camis, upper(nta) AS nta, latitude, longitude, CASE
        WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'half_missing'
        WHEN latitude = 0 OR longitude = 0 THEN 'zero'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
        WHEN NOT EXISTS (FROM neighborhoods WHERE upper(nta_code) = upper(nta)) THEN 'unknown_nta'
        END AS fault
    FROM restaurants
    WHERE camis IS NOT NULL
),
centered AS (
    SELECT *, median(latitude) OVER area AS lat, median(longitude) OVER area AS lng
    FROM classed
    WHERE fault IS NULL
    WINDOW area AS (PARTITION BY nta)
),
measured AS (
    SELECT camis, round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lat))
        * pow(sin(radians(lng - longitude) / 2), 2)))))::BIGINT AS distance_m
    FROM centered
)
SELECT camis, nta, coalesce(fault, if(distance_m > 2000, 'far', 'ok')) AS status, distance_m
FROM classed LEFT JOIN measured USING (camis)
