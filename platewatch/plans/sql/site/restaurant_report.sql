-- uses: restaurant_profiles, labeling_of_violation_history
SELECT h.camis, position, dba, address, grade_label, badge, date_label, action_label, code_label,
    description_label, flag_label, score_label, type_label, is_critical
FROM labeling_of_violation_history h
JOIN restaurant_profiles p ON h.camis IS NOT DISTINCT FROM p.camis
