-- uses: neighbor_edges
WITH pairs AS MATERIALIZED (
    SELECT region_id, neighbor_cell_id AS halo_cell_id,
        (SELECT o.region_id FROM grid_owner_map o WHERE o.cell_id = neighbor_cell_id) AS halo_owner_region,
        cell_id AS touches_owned_cell_id
    FROM neighbor_edges JOIN grid_owner_map USING (cell_id)
)
SELECT * FROM pairs WHERE region_id <> halo_owner_region
