SELECT * REPLACE (
    trim(upper(boro), ' ') AS boro,
    trim(upper(cuisine), ' ') AS cuisine,
    trim(upper(grade), ' ') AS grade)
FROM input
