-- uses: grid_extent=national_extent, placed_hotspots
WITH marked AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER cell + INTERVAL 24 HOURS, true) AS opens
    FROM placed_hotspots
    WINDOW cell AS (PARTITION BY cell_id ORDER BY timestamp)
)
SELECT cell_id, first_seen, max(timestamp) AS last_seen, count(*) AS hotspot_count, max(frp) AS max_frp
FROM (SELECT *, max(timestamp) FILTER (opens) OVER (PARTITION BY cell_id ORDER BY timestamp) AS first_seen FROM marked)
GROUP BY ALL
