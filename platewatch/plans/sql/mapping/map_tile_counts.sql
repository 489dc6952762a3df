-- uses: map_pins
SELECT zoom::INTEGER AS zoom,
    floor(pow(2, zoom) * (lng + 180) / 360)::BIGINT AS tile_x,
    floor(pow(2, zoom) * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
    count(*) AS markers,
    count(*) FILTER (grade = 'A') AS grade_a,
    count(*) FILTER (grade = 'B') AS grade_b,
    count(*) FILTER (grade = 'C') AS grade_c,
    count(*) FILTER (grade NOT IN ('A', 'B', 'C')) AS grade_other,
    avg(lat) AS mean_lat, avg(lng) AS mean_lng
FROM map_pins, range(12, 20) zooms(zoom)
WHERE drawn AND lat > -85 AND lat < 85 AND lng >= -180 AND lng < 180
GROUP BY ALL
