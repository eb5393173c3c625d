-- uses: grid_owner_map
SELECT cell_id,
    degrees(2 * atan(sqrt(tan(radians(45 + min_lat / 2)) * tan(radians(45 + max_lat / 2))))) - 90 AS centroid_lat,
    center_lon AS centroid_lon
FROM grid_owner_map
