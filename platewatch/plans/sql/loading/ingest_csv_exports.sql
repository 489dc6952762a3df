-- uses: dates_of_categories_of_numbers_of_presence_of_scan_csv
FROM dates_of_categories_of_numbers_of_presence_of_scan_csv
