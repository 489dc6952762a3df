-- uses: page_views, restaurants, ranking_of_stored_and_fed
WITH known AS (
    SELECT view_id, v.camis, count(update_id) AS updates_known, arg_min(grade, age) AS known_grade
    FROM page_views v
    LEFT JOIN ranking_of_stored_and_fed r
        ON v.camis = r.camis AND coalesce(sent_at, '-infinity') <= requested_at
    WHERE v.camis IS NOT NULL
    GROUP BY view_id, v.camis
)
SELECT view_id, camis, grade AS stored_grade, known_grade, updates_known,
    grade IS DISTINCT FROM known_grade AS stale
FROM known LEFT JOIN restaurants USING (camis)
