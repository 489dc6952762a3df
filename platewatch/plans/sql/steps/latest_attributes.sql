-- uses: build_restaurants
SELECT * EXCLUDE (grade, grade_date, history_size) FROM build_restaurants
