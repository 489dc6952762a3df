-- uses: restaurants
SELECT camis, grade, if(grade IN ('A', 'B', 'C'), grade, 'pending') || '.jpeg' AS badge
FROM restaurants
