-- uses: restaurants
SELECT camis, dba, concat(building, ' ', street, ', ', boro, ' ', zipcode) AS address,
    coalesce(nullif(phone, ''), 'This Data is Not Available yet') AS phone_label,
    coalesce(nullif(cuisine, ''), 'This Data is Not Available yet') AS cuisine_label,
    coalesce(nullif(grade, ''), 'N/A') AS grade_label
FROM restaurants
