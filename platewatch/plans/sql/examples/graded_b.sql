-- uses: build_restaurants
FROM build_restaurants WHERE grade = 'B'
