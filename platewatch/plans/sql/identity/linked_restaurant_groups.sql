-- uses: restaurants
WITH RECURSIVE tidy AS (
    SELECT camis, grade, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        list_transform([building, street, zipcode],
            lambda part: nullif(trim(regexp_replace(upper(part), ' +', ' ', 'g'), ' '), '')
        ) AS place
    FROM restaurants
    WHERE camis IS NOT NULL
),
contacts AS (
    SELECT camis, digits AS contact FROM tidy
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
    UNION ALL
    SELECT camis, to_json(place)::VARCHAR FROM tidy WHERE list_count(place) = 3
),
spokes AS (SELECT camis, min(camis) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS (SELECT camis AS other, hub AS beyond FROM spokes UNION SELECT hub, camis FROM spokes),
reached(member, other) AS (
    SELECT camis, camis FROM tidy
    UNION
    SELECT member, beyond FROM reached JOIN links USING (other)
)
SELECT member AS camis, min(other) AS group_id, count(*) AS group_size,
    count(*) FILTER (grade IN ('B', 'C')) AS graded_b_or_c
FROM reached JOIN tidy ON other = tidy.camis
GROUP BY member
