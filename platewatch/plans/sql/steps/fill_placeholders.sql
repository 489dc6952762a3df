-- uses: labeling_of_clean_inspections
SELECT camis, date_label, action_label, flag_label, score_label, type_label
FROM labeling_of_clean_inspections
