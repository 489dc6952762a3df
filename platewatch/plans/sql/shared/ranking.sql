SELECT *, row_number() OVER (
    ORDER BY inspection_date DESC, grade_date DESC, grade DESC, score DESC, violation_code DESC,
        violation_description DESC, action DESC, critical_flag DESC, inspection_type DESC,
        dba DESC, boro DESC, building DESC, street DESC, zipcode DESC, phone DESC, cuisine DESC,
        nta DESC, latitude DESC, longitude DESC, camis DESC) AS age
FROM input
