-- uses: place_values
SELECT place_id, camis,
    coalesce(nullif(numbers['lat'], 0), nullif(numbers['latitude'], 0), nullif(numbers['LAT'], 0),
        nullif(numbers['Latitude'], 0), numbers['[1]']) AS lat,
    coalesce(nullif(numbers['lng'], 0), nullif(numbers['longitude'], 0), nullif(numbers['LNG'], 0),
        nullif(numbers['Longitude'], 0), numbers['[0]']) AS lng
FROM place_values
WHERE lat IS NOT NULL AND lng IS NOT NULL
