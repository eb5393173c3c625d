-- uses: state_week_hotspots, forecast_latest_upsert
WITH urls AS (
    SELECT DISTINCT state, forecast_hourly_url AS url FROM point_metadata JOIN point_states USING (longitude, latitude)
), weather AS (
    SELECT date_trunc('week', date::date)::date AS week_start, state,
        avg(temperature) AS t, avg(wind_speed_mph) AS wind, avg(humidity) AS h,
        CASE
            WHEN h < 10 THEN 0.03229 + 0.281073 * h - 0.000578 * h * t
            WHEN h <= 50 THEN 2.22749 + 0.160107 * h - 0.014784 * t
            ELSE 21.0606 + 0.005565 * h * h - 0.00035 * h * t - 0.483199 * h
        END / 30 AS m,
        (1 - 2 * m + 1.5 * m * m - 0.5 * m * m * m) * sqrt(1 + wind * wind) / 0.3002 AS danger
    FROM urls JOIN forecast_latest_upsert USING (url)
    GROUP BY week_start, state
)
SELECT week_start, state, coalesce(f.hotspot_count, 0) AS hotspot_count,
    t AS avg_temp, wind AS avg_wind_speed, h AS avg_humidity,
    round(70 * least(ln(1 + coalesce(f.hotspot_count, 0)) / ln(5001), 1) + 30 * least(greatest(danger, 0) / 50, 1), 2)
        AS severity_score,
    CASE WHEN severity_score < 25 THEN 'Low' WHEN severity_score < 50 THEN 'Moderate'
        WHEN severity_score < 75 THEN 'High' ELSE 'Critical' END AS severity_class
FROM (SELECT DISTINCT week_start, s.state FROM state_week_hotspots, state_shapes s)
LEFT JOIN state_week_hotspots f USING (week_start, state)
LEFT JOIN weather USING (week_start, state)
