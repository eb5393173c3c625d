-- The nearest site of each active cell.
-- uses: placed_hotspots, grid_owner_map, point_metadata
SELECT cell_id, lookup_id, forecast_hourly_url AS url
FROM grid_owner_map, point_metadata
WHERE cell_id IN (SELECT cell_id FROM placed_hotspots)
QUALIFY row_number() OVER (
    PARTITION BY cell_id ORDER BY pow(latitude - center_lat, 2) + pow(longitude - center_lon, 2), lookup_id) = 1
