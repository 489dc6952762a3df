SELECT * REPLACE (
    replace(latitude, ',', '.') AS latitude, replace(longitude, ',', '.') AS longitude)
FROM inspections
