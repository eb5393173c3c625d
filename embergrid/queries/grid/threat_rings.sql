-- uses: study_grid_hotspots, study_grid_neighbors
WITH RECURSIVE walks AS (
    SELECT study_id, date, cell_id, 0 AS hops, cell_id AS source_cell_id FROM study_grid_hotspots WHERE NOT is_clamped
    UNION
    SELECT study_id, date, neighbor_cell_id, hops + 1, source_cell_id
    FROM walks JOIN study_grid_neighbors USING (study_id, cell_id)
    WHERE hops < 5
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY study_id, date, cell_id ORDER BY hops, source_cell_id) = 1
