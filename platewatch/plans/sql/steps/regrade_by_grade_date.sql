-- uses: restaurants
SELECT * EXCLUDE (shown_grade) REPLACE (shown_grade AS grade) FROM restaurants
