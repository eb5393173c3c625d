-- uses: hotspots_clean
SELECT floor(longitude * 64)::bigint AS pixel_x, floor(latitude * 64)::bigint AS pixel_y,
    count(*) AS estimated_count, (sum(count(*)) OVER ())::bigint AS total_hotspots
FROM hotspots_clean
GROUP BY pixel_x, pixel_y
QUALIFY estimated_count * 1000 >= total_hotspots
