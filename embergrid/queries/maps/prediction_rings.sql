-- The exported rows without their feature text, whose spelling is free.
-- uses: predict_next_day, grid_owner_map
SELECT date, cell_id, target_date, region_id, score, predicted_fire_next_day, min_lon, min_lat, max_lon, max_lat,
    [[max_lon, min_lat], [max_lon, max_lat], [min_lon, max_lat], [min_lon, min_lat], [max_lon, min_lat]] AS ring
FROM predict_next_day JOIN grid_owner_map USING (cell_id, region_id)
