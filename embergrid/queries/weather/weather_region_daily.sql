-- uses: region_sites, weather_site_daily
SELECT region_id::int AS region_id, date, temp_mean, temp_max, wind_speed_mean, wind_speed_max, wind_dir_mean
FROM region_sites JOIN weather_site_daily USING (url)
