-- uses: daily_features, halo_cells
SELECT date, region_id, cell_id, region_id AS owner_region_id, false AS is_halo FROM daily_features
UNION
SELECT date, h.region_id, cell_id, halo_owner_region, true
FROM daily_features JOIN halo_cells h ON halo_cell_id = cell_id
