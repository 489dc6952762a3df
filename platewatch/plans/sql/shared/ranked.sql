-- uses: ranking_of_clean_inspections
FROM ranking_of_clean_inspections
