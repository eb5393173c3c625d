-- uses: daily_features
WITH active AS (
    SELECT date, cell_id, region_id, cell_id // n_rows AS x, cell_id % n_rows AS y FROM daily_features, grid_extent
)
SELECT date, a.cell_id, a.region_id,
    count(*) FILTER (greatest(abs(a.x - b.x), abs(a.y - b.y)) = 1) AS burning_neighbors,
    count(*) FILTER (greatest(abs(a.x - b.x), abs(a.y - b.y)) = 2) AS two_hop_burning_neighbors
FROM active a JOIN active b USING (date)
GROUP BY ALL
