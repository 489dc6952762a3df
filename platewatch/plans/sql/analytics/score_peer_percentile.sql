-- uses: restaurants, latest_scores
SELECT camis, boro, cuisine, score, count(*) OVER (PARTITION BY boro, cuisine) - 1 AS peers,
    (rank() OVER (PARTITION BY boro, cuisine ORDER BY score DESC) - 1) / nullif(peers, 0)
        AS cleaner_than_peers,
    (rank() OVER (ORDER BY score DESC) - 1) / nullif(count(*) OVER () - 1, 0) AS cleaner_than_city
FROM restaurants JOIN latest_scores USING (camis)
