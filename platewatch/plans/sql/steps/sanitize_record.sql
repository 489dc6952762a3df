-- uses: build_restaurants
SELECT * REPLACE (grade_date::VARCHAR AS grade_date) FROM build_restaurants
