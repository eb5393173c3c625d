-- uses: daily_features, neighbor_edges
WITH RECURSIVE links AS (
    SELECT a.date, a.cell_id, neighbor_cell_id
    FROM daily_features a JOIN neighbor_edges e ON e.cell_id = a.cell_id
    JOIN daily_features b ON b.date = a.date AND b.cell_id = neighbor_cell_id
), reached AS (
    SELECT date, cell_id, cell_id AS origin FROM daily_features
    UNION
    SELECT date, neighbor_cell_id, origin FROM reached JOIN links USING (date, cell_id) WHERE origin < neighbor_cell_id
)
SELECT date, cell_id, cluster_id, count(*) OVER complex AS cluster_cells,
    (sum(hotspot_count) OVER complex)::bigint AS cluster_hotspots
FROM (SELECT date, cell_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN daily_features USING (date, cell_id)
WINDOW complex AS (PARTITION BY date, cluster_id)
