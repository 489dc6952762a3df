-- uses: build_restaurants
FROM build_restaurants
WHERE dba ILIKE '%pizza%' OR street ILIKE '%pizza%' OR boro ILIKE '%pizza%'
    OR cuisine ILIKE '%pizza%'
