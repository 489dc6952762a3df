-- uses: build_restaurants
FROM build_restaurants WHERE grade = 'Z' OR grade IS NULL
