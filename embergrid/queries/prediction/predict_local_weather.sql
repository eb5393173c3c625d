-- uses: fire_points, target_dates, cell_sites, weather_site_daily
SELECT f.date, cell_id, target_date, lookup_id,
    coalesce(w.temp_max, 0) AS temp_max, coalesce(w.wind_speed_max, 0) AS wind_speed_max,
    points + 0.04 * coalesce(w.temp_max, 0) + 0.12 * coalesce(w.wind_speed_max, 0) AS score,
    (round(score, 6) >= 15)::int AS predicted_fire_next_day
FROM fire_points f
JOIN target_dates t ON t.date = f.date
LEFT JOIN cell_sites s USING (cell_id)
LEFT JOIN weather_site_daily w ON w.url = s.url AND w.date = target_date
