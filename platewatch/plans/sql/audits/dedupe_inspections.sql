-- uses: dates_of_categories_of_numbers_of_presence_of_spelled_rows
SELECT * EXCLUDE (times), sum(times)::BIGINT AS copies, count(*) AS spellings
FROM dates_of_categories_of_numbers_of_presence_of_spelled_rows
GROUP BY ALL
