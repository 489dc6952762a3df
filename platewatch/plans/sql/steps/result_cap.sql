-- uses: build_restaurants
FROM build_restaurants ORDER BY camis LIMIT 200
