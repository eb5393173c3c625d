-- uses: study_grid_hotspots
SELECT study_id, cell_id, count(*) AS hotspot_count, count(*) FILTER (is_clamped) AS clamped_count
FROM study_grid_hotspots
GROUP BY ALL
