-- uses: build_restaurants
FROM build_restaurants
WHERE upper(nta) IN (SELECT upper(nta_code) FROM neighborhoods WHERE nta_name ILIKE '%thorpe%')
