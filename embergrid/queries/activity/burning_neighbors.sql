-- uses: daily_features
SELECT date, touched AS cell_id, touched * regions // n_cells + 1 AS region_id, count(*) AS burning_neighbors
FROM (
    SELECT date, regions, n_cells, cell_id + east * n_rows + north AS touched
    FROM daily_features, grid_extent, grid_settings, range(-1, 2) e(east), range(-1, 2) n(north)
    WHERE (east <> 0 OR north <> 0)
        AND cell_id // n_rows + east BETWEEN 0 AND n_cols - 1
        AND cell_id % n_rows + north BETWEEN 0 AND n_rows - 1
)
GROUP BY ALL
