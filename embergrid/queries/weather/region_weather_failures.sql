-- uses: weather_points, point_metadata, weather_fetch_errors, weather_region_daily, predict_next_day
WITH sited AS (
    SELECT region_id, center_lat, center_lon, lookup_id, forecast_hourly_url AS url,
        pow(latitude - center_lat, 2) + pow(longitude - center_lon, 2) AS reach
    FROM weather_points LEFT JOIN point_metadata ON true
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY reach, lookup_id) = 1
), failed AS (
    SELECT e.*, fetched_at FROM weather_fetch_errors e JOIN forecast_responses ON fetch_id = request_id
    WHERE kind = 'forecast'
), filled AS (
    SELECT p.region_id, target_date
    FROM predict_next_day p LEFT JOIN weather_region_daily w ON w.region_id = p.region_id AND w.date = target_date
    WHERE w.temp_max IS NULL OR w.wind_speed_max IS NULL
)
SELECT * EXCLUDE (reach),
    (SELECT count(*) FROM failed WHERE url = s.url) AS failed_forecasts,
    (SELECT last(error ORDER BY fetched_at, request_id) FROM failed WHERE url = s.url) AS last_error,
    (SELECT count(*) FROM weather_fetch_errors WHERE isfinite(latitude) AND isfinite(longitude)
        AND coalesce(pow(latitude - center_lat, 2) + pow(longitude - center_lon, 2) < reach, true)) AS failed_lookups,
    (SELECT count(*) FROM weather_region_daily WHERE region_id = s.region_id) AS weather_days,
    (SELECT count(*) FROM predict_next_day WHERE region_id = s.region_id) AS predictions,
    (SELECT count(*) FROM filled WHERE region_id = s.region_id) AS zero_filled,
    (SELECT coalesce(list_sort(list(DISTINCT target_date)), []) FROM filled WHERE region_id = s.region_id)
        AS zero_filled_dates
FROM sited s
