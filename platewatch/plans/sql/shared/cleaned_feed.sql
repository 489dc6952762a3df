-- uses: dates_of_categories_of_numbers_of_presence_of_inspection_feed
SELECT DISTINCT * FROM dates_of_categories_of_numbers_of_presence_of_inspection_feed
