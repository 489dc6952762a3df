SELECT count(*) AS times, * FROM inspections GROUP BY ALL
