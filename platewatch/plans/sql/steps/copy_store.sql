-- uses: clean_inspections
FROM clean_inspections
