-- uses: placed_hotspots, burning_neighbors
WITH exposed AS (
    SELECT date, cell_id FROM daily_features UNION SELECT date, cell_id FROM burning_neighbors
)
SELECT date, cell_id, region_id, count(*) AS hotspot_count, max(frp) AS max_frp, min(timestamp) AS first_seen,
    date::date - (SELECT min(date)::date FROM daily_features) >= 7 AS full_history
FROM placed_hotspots h
WHERE NOT EXISTS (SELECT 1 FROM exposed e WHERE e.cell_id = h.cell_id AND h.date::date - e.date::date BETWEEN 1 AND 7)
GROUP BY date, cell_id, region_id
