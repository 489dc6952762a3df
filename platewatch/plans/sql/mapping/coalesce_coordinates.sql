-- uses: place_values
WITH stated AS (
    SELECT place_id, camis, upper(texts['BORO']) AS boro,
        coalesce(numbers['Latitude'], numbers['LAT'], numbers['lat'], numbers['latitude']) AS y,
        coalesce(numbers['Longitude'], numbers['LNG'], numbers['lng'], numbers['longitude']) AS x,
        y IS NOT NULL AND x IS NOT NULL AS own
    FROM place_values
)
SELECT place_id, camis, if(own, y, centroid_lat) AS lat, if(own, x, centroid_lng) AS lng,
    CASE WHEN own THEN 'own' WHEN centroid_lat IS NULL THEN 'none' ELSE 'centroid' END AS origin
FROM stated LEFT JOIN centroids USING (boro)
