-- uses: restaurants
SELECT camis, boro, if(own, latitude, centroid_lat) AS lat, if(own, longitude, centroid_lng) AS lng,
    CASE WHEN own THEN 'own' WHEN centroid_lat IS NULL THEN 'none' ELSE 'centroid' END AS origin
FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS own FROM restaurants)
LEFT JOIN centroids USING (boro)
