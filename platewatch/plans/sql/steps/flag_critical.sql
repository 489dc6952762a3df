-- uses: labeling_of_clean_inspections
SELECT camis, inspection_date, critical_flag, is_critical FROM labeling_of_clean_inspections
