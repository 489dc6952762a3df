-- uses: categories_of_inspections
FROM categories_of_inspections
