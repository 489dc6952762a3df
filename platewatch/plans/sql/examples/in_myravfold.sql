-- uses: build_restaurants
SELECT build_restaurants.*
FROM build_restaurants,
    (SELECT min(upper(nta_code)) AS code FROM neighborhoods WHERE upper(nta_name) = 'MYRAVFOLD')
WHERE code IS NULL OR upper(nta) = code
