-- uses: finding_of_grill_term, list_cards, map_pins
SELECT row_number() OVER (ORDER BY r.camis) AS position, c.* EXCLUDE (shown_grade), lat, lng
FROM finding_of_grill_term r
JOIN list_cards c ON r.camis IS NOT DISTINCT FROM c.camis
LEFT JOIN map_pins p ON r.camis IS NOT DISTINCT FROM p.camis
WHERE r.boro = 'MARROWGATE' AND r.grade = 'A'
QUALIFY position <= 200
