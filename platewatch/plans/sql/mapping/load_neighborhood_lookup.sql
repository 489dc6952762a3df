-- uses: restaurants
SELECT camis, nta, min(nta_code) AS nta_code, arg_min(nta_name, nta_code) AS nta_name
FROM restaurants LEFT JOIN neighborhoods ON upper(nta) = upper(nta_code)
GROUP BY camis, nta
