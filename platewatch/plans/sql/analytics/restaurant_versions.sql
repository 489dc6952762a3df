-- uses: visit_rows
WITH states AS (
    SELECT camis, inspection_date,
        first(struct_pack(dba, boro, building, street, zipcode, phone, cuisine) ORDER BY age)
            AS state,
        row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC) AS visits_left
    FROM visit_rows
    GROUP BY camis, inspection_date
),
starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY camis ORDER BY inspection_date)
)
SELECT camis, row_number() OVER by_date AS version, inspection_date AS valid_from,
    lead(inspection_date) OVER by_date AS valid_to, state.*,
    visits_left - lead(visits_left, 1, 0) OVER by_date AS visits
FROM starts
WINDOW by_date AS (PARTITION BY camis ORDER BY inspection_date)
