-- uses: restaurants
WITH found AS (
    SELECT camis, dba, unnest(regexp_extract_all(
        upper(concat_ws(' ', dba, street, boro, cuisine)), '[\p{L}0-9]+')) AS word
    FROM restaurants
    WHERE camis IS NOT NULL
)
SELECT word, camis, count(*) AS occurrences,
    coalesce(list_contains(regexp_extract_all(upper(dba), '[\p{L}0-9]+'), word), false) AS in_name,
    count(*) OVER (PARTITION BY word) AS restaurants
FROM found
GROUP BY word, camis, dba
