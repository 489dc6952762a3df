-- uses: numbers_of_presence_of_inspections
FROM numbers_of_presence_of_inspections
