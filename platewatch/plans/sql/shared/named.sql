-- uses: restaurants
SELECT *, trim(regexp_replace(upper(dba), '[^\p{L}0-9]+', ' ', 'g')) AS name
FROM restaurants
WHERE camis IS NOT NULL
