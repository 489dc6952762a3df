-- uses: build_restaurants
FROM build_restaurants WHERE cuisine = 'ITALIAN'
