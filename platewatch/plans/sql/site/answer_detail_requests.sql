-- uses: page_views, restaurant_profiles, build_restaurants
SELECT view_id, camis, history_size IS NOT NULL AS found, p.dba, address, grade_label, badge,
    inspection_date, history_size
FROM page_views
LEFT JOIN restaurant_profiles p USING (camis)
LEFT JOIN build_restaurants USING (camis)
