-- uses: halo_cells
SELECT region_id, touches_owned_cell_id AS cell_id, count(*) AS num_foreign_neighbors,
    array_to_string(list_sort(list(DISTINCT halo_owner_region)), ',') AS foreign_neighbor_regions
FROM halo_cells
GROUP BY region_id, touches_owned_cell_id
