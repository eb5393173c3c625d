-- The fixed grid of the stored and streamed tables.
SELECT -125::double AS min_lon, 24::double AS min_lat, 0.25::double AS cell_size,
    236::bigint AS n_cols, 104::bigint AS n_rows, 24544::bigint AS n_cells
