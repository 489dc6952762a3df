-- uses: labeling_of_clean_inspections
SELECT camis, inspection_date, code_label, description_label FROM labeling_of_clean_inspections
