-- uses: restaurants, dates_of_categories_of_numbers_of_presence_of_pointed_rows
WITH sighted AS (FROM dates_of_categories_of_numbers_of_presence_of_pointed_rows),
readings AS (
    SELECT *, latitude AS lat, longitude AS lng, false AS swapped FROM sighted
    UNION ALL BY NAME
    SELECT *, longitude AS lat, latitude AS lng, true AS swapped FROM sighted
    UNION ALL BY NAME
    SELECT camis, boro, latitude AS lat, longitude AS lng, true AS is_current FROM restaurants
),
near AS (
    FROM readings JOIN centroids USING (boro)
    WHERE pow(sin(radians(centroid_lat - lat) / 2), 2) + cos(radians(lat))
        * cos(radians(centroid_lat)) * pow(sin(radians(centroid_lng - lng) / 2), 2)
        <= pow(sin(50000 / 6371000 / 2), 2)
)
SELECT DISTINCT ON (r.camis) r.camis, r.latitude, r.longitude, inspection_date AS seen_on,
    lat, lng, swapped
FROM restaurants r
JOIN near ON r.camis = near.camis
    AND regexp_extract_all(upper(r.building), '[^ ]+')
        IS NOT DISTINCT FROM regexp_extract_all(upper(near.building), '[^ ]+')
    AND regexp_extract_all(upper(r.street), '[^ ]+')
        IS NOT DISTINCT FROM regexp_extract_all(upper(near.street), '[^ ]+')
WHERE r.boro IN (SELECT boro FROM centroids)
    AND NOT EXISTS (FROM near sound WHERE sound.is_current AND sound.camis = r.camis)
ORDER BY seen_on DESC, lat DESC, lng DESC, swapped DESC
