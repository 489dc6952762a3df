-- uses: located
WITH pairs AS (
    SELECT poor.camis, good.camis AS alternative_camis, cuisine,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(good.latitude - poor.latitude) / 2), 2)
            + cos(radians(poor.latitude)) * cos(radians(good.latitude))
            * pow(sin(radians(good.longitude - poor.longitude) / 2), 2)))) AS distance_m
    FROM located poor JOIN located good USING (cuisine)
    WHERE poor.grade IN ('B', 'C') AND good.grade = 'A' AND cuisine <> ''
)
SELECT camis,
    row_number() OVER (
        PARTITION BY camis ORDER BY distance_m, alternative_camis)::INTEGER AS position,
    alternative_camis, cuisine, distance_m
FROM pairs
WHERE distance_m <= 2000
QUALIFY position <= 3
