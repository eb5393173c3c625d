-- uses: fire_points, target_dates, weather_region_daily
SELECT f.date, target_date, f.region_id, cell_id, hotspot_count AS current_hotspot_count, burning_neighbors,
    avg_frp, max_frp, avg_brightness, high_conf_count,
    coalesce(w.temp_mean, 0) AS temp_mean, coalesce(w.temp_max, 0) AS temp_max,
    coalesce(w.wind_speed_mean, 0) AS wind_speed_mean, coalesce(w.wind_speed_max, 0) AS wind_speed_max,
    coalesce(w.wind_dir_mean, 0) AS wind_dir_mean,
    points + 0.04 * coalesce(w.temp_max, 0) + 0.12 * coalesce(w.wind_speed_max, 0) AS score,
    (round(score, 6) >= 15)::int AS predicted_fire_next_day
FROM fire_points f
JOIN target_dates t ON t.date = f.date
LEFT JOIN weather_region_daily w ON w.region_id = f.region_id AND w.date = target_date
