-- uses: records_of_ranking_of_stored_and_fed
SELECT r.*, CASE WHEN fed = 0 THEN 'untouched' WHEN fed = history_size THEN 'inserted'
    ELSE 'updated' END AS status, fed AS feed_rows
FROM records_of_ranking_of_stored_and_fed r
JOIN (SELECT camis, count(update_id) AS fed FROM stored_and_fed GROUP BY camis) f
    ON r.camis IS NOT DISTINCT FROM f.camis
