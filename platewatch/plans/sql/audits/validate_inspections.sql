-- uses: presence_of_inspections, clean_inspections
WITH given AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM presence_of_inspections)
    ON COLUMNS(*) INTO NAME column_name VALUE given
),
usable AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_inspections)
    ON COLUMNS(*) INTO NAME column_name VALUE usable
),
variety AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM clean_inspections)
    ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
),
altered AS (
    UNPIVOT (
        SELECT count(*) FILTER (boro <> trim(upper(boro), ' ')) AS boro,
            count(*) FILTER (cuisine <> trim(upper(cuisine), ' ')) AS cuisine,
            count(*) FILTER (grade <> trim(upper(grade), ' ')) AS grade,
            count(*) FILTER (zipcode LIKE '%.0') AS zipcode
        FROM presence_of_inspections)
    ON COLUMNS(*) INTO NAME column_name VALUE altered
)
SELECT column_name, total, total - given AS missing, given - usable AS unreadable, usable,
    coalesce(altered, 0) AS altered, distinct_values
FROM (SELECT count(*) AS total FROM inspections), given
JOIN usable USING (column_name)
JOIN variety USING (column_name)
LEFT JOIN altered USING (column_name)
