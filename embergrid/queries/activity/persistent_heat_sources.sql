-- uses: hotspots_clean
SELECT floor(longitude * 256)::bigint AS pixel_x, floor(latitude * 256)::bigint AS pixel_y,
    count(DISTINCT date) AS active_days, min(date) AS first_date, max(date) AS last_date,
    count(*) AS hotspot_count, avg(frp) AS avg_frp
FROM hotspots_clean
GROUP BY ALL
HAVING active_days >= 10 AND count(*) FILTER (frp < 5) > count(*) / 2
