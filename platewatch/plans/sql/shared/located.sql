-- uses: restaurants
FROM restaurants
WHERE camis IS NOT NULL AND latitude <> 0 AND longitude <> 0
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
