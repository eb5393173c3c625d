SELECT 0.03125::double AS cell_size, 24 AS regions
