-- Each hotspot in its cell of every regular supplied grid.
-- uses: study_grid_check, hotspots_clean
WITH frames AS (
    SELECT study_id, cell_width, cell_height, n_cols, n_rows, min(min_lon) AS west, min(min_lat) AS south
    FROM study_grid_check JOIN study_grids USING (study_id)
    WHERE is_regular
    GROUP BY ALL
), cells AS (
    SELECT study_id, cell_id,
        round_even((min_lon - west) / cell_width, 0) AS x, round_even((min_lat - south) / cell_height, 0) AS y
    FROM study_grids JOIN frames USING (study_id)
), points AS (
    SELECT study_id, date,
        floor((longitude - west) / cell_width) AS raw_x, floor((latitude - south) / cell_height) AS raw_y,
        least(greatest(raw_x, 0), n_cols - 1) AS x, least(greatest(raw_y, 0), n_rows - 1) AS y
    FROM hotspots_clean, frames
)
SELECT study_id, cell_id, date, x <> raw_x OR y <> raw_y AS is_clamped FROM points JOIN cells USING (study_id, x, y)
