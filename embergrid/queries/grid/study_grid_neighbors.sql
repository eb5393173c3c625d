WITH boxes AS (
    SELECT * FROM study_grids WHERE isfinite(min_lon) AND isfinite(min_lat) AND isfinite(max_lon) AND isfinite(max_lat)
), pairs AS (
    SELECT study_id, a.cell_id, b.cell_id AS neighbor_cell_id,
        least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon) AS lon_overlap,
        least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat) AS lat_overlap
    FROM boxes a JOIN boxes b USING (study_id)
)
SELECT study_id, cell_id, neighbor_cell_id, IF(lon_overlap = 0 AND lat_overlap = 0, 'corner', 'side') AS contact
FROM pairs
WHERE cell_id <> neighbor_cell_id AND lon_overlap >= 0 AND lat_overlap >= 0 AND (lon_overlap = 0 OR lat_overlap = 0)
