-- uses: burning_neighbors, target_dates, weather_region_daily
SELECT b.date, cell_id, target_date, b.region_id, b.burning_neighbors,
    coalesce(w.temp_max, 0) AS temp_max, coalesce(w.wind_speed_max, 0) AS wind_speed_max,
    1.5::double * b.burning_neighbors + 0.04 * coalesce(w.temp_max, 0) + 0.12 * coalesce(w.wind_speed_max, 0) AS score
FROM burning_neighbors b
ANTI JOIN daily_features USING (date, cell_id)
JOIN target_dates t ON t.date = b.date
LEFT JOIN weather_region_daily w ON w.region_id = b.region_id AND w.date = target_date
