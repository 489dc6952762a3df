-- uses: cited, inspection_visits
WITH RECURSIVE items AS (
    SELECT camis, inspection_date, violation_code AS code, total,
        count(*) OVER (PARTITION BY violation_code) / total AS alone
    FROM cited, (SELECT count(*) AS total FROM inspection_visits)
),
subsets AS (
    SELECT camis, inspection_date, total, [code] AS members, alone AS expected FROM items
    UNION ALL
    SELECT camis, inspection_date, items.total, members || [code], expected * alone
    FROM subsets JOIN items USING (camis, inspection_date)
    WHERE code > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS codes, len(members)::INTEGER AS set_size,
    count(*) AS visits, count(*) / total AS support, count(*) / total / min(expected) AS lift
FROM subsets
WHERE len(members) >= 2
GROUP BY members, total
HAVING count(*) >= 3 AND 500 * count(*) >= total
