-- uses: request_matches, map_pins
WITH extents AS (
    SELECT q.request_id, count(position) AS shown, count(lat) AS pins,
        count(*) FILTER (drawn) AS markers,
        min(lat) FILTER (drawn) AS s, max(lat) FILTER (drawn) AS n,
        min(lng) FILTER (drawn) AS w, max(lng) FILTER (drawn) AS e
    FROM search_requests q
    LEFT JOIN (
        FROM request_matches m LEFT JOIN map_pins p ON m.camis IS NOT DISTINCT FROM p.camis
        WHERE position <= 200
    ) USING (request_id)
    GROUP BY q.request_id
)
SELECT request_id, shown, pins, markers,
    s - 0.2 * (n - s) AS south, n + 0.2 * (n - s) AS north,
    w - 0.2 * (e - w) AS west, e + 0.2 * (e - w) AS east
FROM extents
