-- uses: restaurants
WITH codes AS (
    SELECT upper(nta_code) AS code FROM neighborhoods, input WHERE contains(upper(nta_name), term)
)
SELECT restaurants.*
FROM restaurants, input
WHERE if(EXISTS (FROM codes), upper(nta) IN (FROM codes),
    contains(upper(dba), term) OR contains(upper(street), term)
        OR contains(boro, term) OR contains(cuisine, term))
