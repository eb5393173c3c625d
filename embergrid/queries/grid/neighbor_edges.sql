-- uses: grid_owner_map
SELECT cell_id, cell_id + east * n_rows + north AS neighbor_cell_id
FROM grid_owner_map, grid_extent, range(-1, 2) e(east), range(-1, 2) n(north)
WHERE (east <> 0 OR north <> 0)
    AND cell_id // n_rows + east BETWEEN 0 AND n_cols - 1
    AND cell_id % n_rows + north BETWEEN 0 AND n_rows - 1
