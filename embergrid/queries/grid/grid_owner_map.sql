-- uses: grid_extent, grid_settings
WITH corners AS (
    SELECT cell_id, cell_id * regions // n_cells + 1 AS region_id, cell_size,
        min_lon + cell_size * (cell_id // n_rows) AS west, min_lat + cell_size * (cell_id % n_rows) AS south
    FROM (SELECT *, unnest(range(n_cells)) AS cell_id FROM grid_extent NATURAL JOIN grid_settings)
)
SELECT cell_id, region_id, west AS min_lon, south AS min_lat, west + cell_size AS max_lon, south + cell_size AS max_lat,
    (min_lon + max_lon) / 2 AS center_lon, (min_lat + max_lat) / 2 AS center_lat,
    row_number() OVER (ORDER BY west, south) - 1 AS partition_rank
FROM corners
