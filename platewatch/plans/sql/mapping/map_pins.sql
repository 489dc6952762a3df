-- uses: centroid_fallback, restaurants
SELECT r.camis, lat, lng, origin = 'centroid' AS from_centroid, lat <> 0 AND lng <> 0 AS drawn,
    coalesce(dba, '') AS name, coalesce(cuisine, '') AS cuisine, coalesce(shown_grade, '') AS grade,
    CASE shown_grade WHEN 'A' THEN '#003399' WHEN 'B' THEN '#4B8B3B' WHEN 'C' THEN '#B65C2B'
        ELSE '#A0A0A0' END AS color
FROM restaurants r JOIN centroid_fallback p ON r.camis IS NOT DISTINCT FROM p.camis
WHERE origin <> 'none'
