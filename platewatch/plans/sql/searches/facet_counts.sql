-- uses: restaurants
SELECT boro, cuisine, grade, count(*) AS restaurants
FROM (SELECT boro, cuisine, coalesce(grade, 'Z') AS grade FROM restaurants)
GROUP BY CUBE (boro, cuisine, grade)
HAVING (grouping(boro) = 1 OR boro <> '')
    AND (grouping(cuisine) = 1 OR cuisine <> '')
    AND (grouping(grade) = 1 OR grade <> '')
