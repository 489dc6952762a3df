-- uses: named
SELECT left(name, typed) AS prefix,
    row_number() OVER (PARTITION BY prefix ORDER BY restaurants DESC, name)::INTEGER AS position,
    name, restaurants
FROM (SELECT name, count(*) AS restaurants FROM named GROUP BY name), range(2, 9) sizes(typed)
WHERE typed <= length(name)
QUALIFY position <= 5
