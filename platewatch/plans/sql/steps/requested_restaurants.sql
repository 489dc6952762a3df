-- uses: build_restaurants, page_views
FROM build_restaurants SEMI JOIN page_views USING (camis)
