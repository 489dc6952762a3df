-- uses: build_restaurants
FROM build_restaurants WHERE zipcode = '21305'
