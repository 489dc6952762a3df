-- uses: ranked
FROM ranked WHERE camis IS NOT NULL AND inspection_date <> DATE '1900-01-01'
