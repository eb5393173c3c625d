-- The rows that cleaning starts from.
SELECT * FROM hotspots
