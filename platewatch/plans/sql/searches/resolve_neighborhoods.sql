-- uses: terms, restaurants
SELECT term, nta_code, nta_name, requests,
    (SELECT count(*) FROM restaurants WHERE upper(nta) = upper(nta_code)) AS restaurants
FROM terms JOIN neighborhoods ON contains(upper(nta_name), term)
