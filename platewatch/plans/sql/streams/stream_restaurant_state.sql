-- uses: records_of_ranking_of_cleaned_feed
SELECT *, (
    SELECT max(update_id) FROM cleaned_feed f WHERE f.camis IS NOT DISTINCT FROM r.camis
) AS last_update_id
FROM records_of_ranking_of_cleaned_feed r
