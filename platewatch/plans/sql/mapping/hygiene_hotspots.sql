-- uses: located
WITH RECURSIVE hot AS (
    SELECT floor(256 * latitude)::INTEGER AS cell_y, floor(256 * longitude)::INTEGER AS cell_x,
        count(*) AS graded, count(*) FILTER (grade <> 'A') AS poor,
        min(camis) FILTER (grade <> 'A') AS cell
    FROM located
    WHERE grade IN ('A', 'B', 'C')
    GROUP BY cell_y, cell_x
    HAVING 4 * poor >= graded
),
touching AS (
    SELECT a.cell AS other, b.cell AS beyond
    FROM hot a JOIN hot b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached(cell, other) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT cell, beyond FROM reached JOIN touching USING (other)
)
SELECT a.cell_y, a.cell_x, a.graded, a.poor,
    min(other) AS hotspot_id, count(*) AS hotspot_cells, sum(b.poor)::BIGINT AS hotspot_poor
FROM hot a JOIN reached USING (cell) JOIN hot b ON b.cell = other
GROUP BY ALL
