-- uses: clean_inspections, cleaned_feed
FROM clean_inspections UNION ALL BY NAME FROM cleaned_feed
