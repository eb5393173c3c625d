-- uses: grid_extent=national_extent, cell_sites, forecast_latest_upsert
SELECT latitude, longitude, timestamp, frp, cell_id, lookup_id, temperature, wind_speed_mph, wind_dir_deg
FROM placed_hotspots
LEFT JOIN cell_sites s USING (cell_id)
LEFT JOIN forecast_latest_upsert f ON f.url = s.url AND start_utc = date_trunc('hour', timestamp)
