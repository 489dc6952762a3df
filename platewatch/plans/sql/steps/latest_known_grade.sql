-- uses: build_restaurants
SELECT camis, grade, grade_date FROM build_restaurants
