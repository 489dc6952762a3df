-- uses: marker_coordinates, place_values
SELECT m.*, coalesce(texts['name'], texts['DBA'], texts['dba'], '') AS title,
    coalesce(texts['cuisine'], texts['CUISINE DESCRIPTION'], texts['CUISINE_DESCRIPTION'], '')
        AS cuisine,
    coalesce(texts['grade'], texts['GRADE'], '') AS grade,
    CASE upper(grade) WHEN 'A' THEN '#003399' WHEN 'B' THEN '#4B8B3B' WHEN 'C' THEN '#B65C2B'
        ELSE '#A0A0A0' END AS color
FROM marker_coordinates m JOIN place_values USING (place_id)
