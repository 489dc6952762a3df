-- uses: cleaned_feed
SELECT update_id, sent_at::DATE AS sent_date, * EXCLUDE (update_id, sent_at) FROM cleaned_feed
