-- uses: run_hotspots, grid_extent, grid_settings
SELECT h.*,
    least(floor((longitude - min_lon) / g.cell_size)::bigint, n_cols - 1) * n_rows
        + least(floor((latitude - min_lat) / g.cell_size)::bigint, n_rows - 1) AS cell_id,
    cell_id * regions // n_cells + 1 AS region_id
FROM run_hotspots h, grid_extent g, grid_settings
