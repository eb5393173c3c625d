-- uses: placed_hotspots, grid_owner_map
SELECT cell_id, hotspot_count,
    (sum(hotspot_count) OVER (ORDER BY cell_id) - hotspot_count)::bigint AS hotspots_before,
    least(hotspots_before * 24 // (sum(hotspot_count) OVER ())::bigint + 1, 24) AS balanced_region_id,
    cell_id * 24 // count(*) OVER () + 1 AS area_region_id
FROM (
    SELECT cell_id, count(date) AS hotspot_count
    FROM grid_owner_map LEFT JOIN placed_hotspots USING (cell_id)
    GROUP BY cell_id
)
