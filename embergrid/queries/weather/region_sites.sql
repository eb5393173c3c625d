-- uses: weather_points, point_metadata
SELECT region_id,
    first(forecast_hourly_url ORDER BY pow(latitude - center_lat, 2) + pow(longitude - center_lon, 2), lookup_id) AS url
FROM weather_points, point_metadata
GROUP BY region_id
