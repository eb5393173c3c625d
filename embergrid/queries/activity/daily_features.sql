-- uses: placed_hotspots
SELECT date, cell_id, region_id, count(*) AS hotspot_count, avg(frp) AS avg_frp, max(frp) AS max_frp,
    avg(bright_ti4) AS avg_brightness, max(bright_ti4) AS max_brightness,
    count(*) FILTER (confidence IN ('h', 'high')) AS high_conf_count,
    count(*) FILTER (confidence IN ('n', 'nominal', 'h', 'high')) AS nominal_or_high_count
FROM placed_hotspots
GROUP BY ALL
