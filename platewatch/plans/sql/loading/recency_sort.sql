-- uses: ranked
SELECT age AS position, * EXCLUDE (age) FROM ranked
