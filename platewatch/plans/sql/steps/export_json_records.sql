-- uses: build_restaurants
SELECT * REPLACE (strftime(grade_date, '%d-%m-%Y') AS grade_date) FROM build_restaurants
