-- uses: clean_inspections
FROM clean_inspections ORDER BY ALL LIMIT 5
