-- uses: run_hotspots, grid_settings
SELECT min(longitude) - cell_size AS min_lon, min(latitude) - cell_size AS min_lat,
    max(longitude) + cell_size AS max_lon, max(latitude) + cell_size AS max_lat, cell_size,
    ceil((max_lon - min_lon) / cell_size)::bigint AS n_cols,
    ceil((max_lat - min_lat) / cell_size)::bigint AS n_rows,
    n_cols * n_rows AS n_cells
FROM run_hotspots, grid_settings
GROUP BY cell_size
