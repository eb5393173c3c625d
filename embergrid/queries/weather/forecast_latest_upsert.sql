-- uses: forecast_hourly
SELECT url, start_utc, start_time[:10] AS date, fetch_id, fetched_at,
    temperature, humidity, wind_speed_mph, wind_dir_deg
FROM forecast_hourly
WHERE start_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url, start_utc ORDER BY fetched_at DESC, fetch_id DESC, period_index DESC) = 1
