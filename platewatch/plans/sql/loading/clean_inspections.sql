-- uses: dates_of_categories_of_numbers_of_presence_of_inspections
FROM dates_of_categories_of_numbers_of_presence_of_inspections
