-- Halos must change nothing.
-- uses: burning_neighbors
SELECT * FROM burning_neighbors
