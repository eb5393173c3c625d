-- uses: predict_next_day
SELECT block_size, date, cell_id // n_rows // block_size AS block_col, cell_id % n_rows // block_size AS block_row,
    g.min_lon + cell_size * (block_col * block_size) AS min_lon,
    g.min_lat + cell_size * (block_row * block_size) AS min_lat,
    count(*) AS cells, sum(predicted_fire_next_day)::bigint AS predicted_cells,
    sum(current_hotspot_count)::bigint AS hotspots, avg(score) AS avg_score, max(score) AS max_score
FROM predict_next_day, grid_extent g, unnest([2, 4, 8, 16]) b(block_size)
GROUP BY block_size, date, block_col, block_row, g.min_lon, g.min_lat, cell_size
