-- uses: predict_next_day, boundary_cells
SELECT 'hotspots_partitioned' AS output, count(*) AS row_count FROM placed_hotspots
UNION ALL SELECT 'owner_map', count(*) FROM grid_owner_map
UNION ALL SELECT 'neighbor_edges', count(*) FROM neighbor_edges
UNION ALL SELECT 'boundary_cells', count(*) FROM boundary_cells
UNION ALL SELECT 'halo_cells', count(*) FROM halo_cells
UNION ALL SELECT 'weather_region_daily', count(*) FROM weather_region_daily
UNION ALL SELECT 'daily_features', count(*) FROM daily_features
UNION ALL SELECT 'predictions', count(*) FROM predict_next_day
UNION ALL SELECT 'predictions_map', count(*) FROM predict_next_day
