SELECT 0.25::double AS cell_size, 3 AS regions
