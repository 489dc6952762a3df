-- uses: map_pins, restaurants
WITH placed AS (
    SELECT lat, lng, unnest(['city', 'borough', 'neighborhood']) AS level,
        unnest(['ALL', boro, upper(nta)]) AS area
    FROM map_pins p JOIN restaurants r ON p.camis IS NOT DISTINCT FROM r.camis
    WHERE drawn
)
SELECT level, area, count(*) AS markers,
    min(lat) - 0.2 * (max(lat) - min(lat)) AS south,
    max(lat) + 0.2 * (max(lat) - min(lat)) AS north,
    min(lng) - 0.2 * (max(lng) - min(lng)) AS west,
    max(lng) + 0.2 * (max(lng) - min(lng)) AS east
FROM placed
WHERE area <> ''
GROUP BY level, area
