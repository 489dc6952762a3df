-- uses: dates_of_inspections
FROM dates_of_inspections
