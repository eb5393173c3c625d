-- uses: placed_hotspots, cell_centroids
SELECT region_id, cell_id, centroid_lat AS center_lat, centroid_lon AS center_lon
FROM (SELECT region_id, min(cell_id) AS cell_id FROM placed_hotspots GROUP BY ALL) JOIN cell_centroids USING (cell_id)
