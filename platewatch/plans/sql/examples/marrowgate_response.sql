-- uses: restaurants, map_pins, violation_history
WITH shown AS (
    SELECT row_number() OVER (ORDER BY r.camis) AS position, r.camis, dba, shown_grade, lat, lng,
        drawn
    FROM restaurants r LEFT JOIN map_pins p ON r.camis IS NOT DISTINCT FROM p.camis
    WHERE boro = 'MARROWGATE'
    QUALIFY position <= 200
),
extent AS (SELECT min(lat) AS s, max(lat) AS n, min(lng) AS w, max(lng) AS e FROM shown WHERE drawn)
SELECT shown.* EXCLUDE (drawn), h.position AS entry_position,
    h.* EXCLUDE (camis, position) REPLACE (
        strftime(inspection_date, '%d-%m-%Y') AS inspection_date,
        strftime(grade_date, '%d-%m-%Y') AS grade_date),
    s - 0.2 * (n - s) AS south, n + 0.2 * (n - s) AS north,
    w - 0.2 * (e - w) AS west, e + 0.2 * (e - w) AS east
FROM shown JOIN violation_history h ON shown.camis IS NOT DISTINCT FROM h.camis, extent
