-- uses: predict_next_day
WITH hourly AS (
    SELECT region_id, date AS target_date,
        CASE
            WHEN humidity < 10 THEN 0.03229 + 0.281073 * humidity - 0.000578 * humidity * temperature
            WHEN humidity <= 50 THEN 2.22749 + 0.160107 * humidity - 0.014784 * temperature
            ELSE 21.0606 + 0.005565 * humidity * humidity - 0.00035 * humidity * temperature - 0.483199 * humidity
        END / 30 AS m,
        (1 - 2 * m + 1.5 * m * m - 0.5 * m * m * m) * sqrt(1 + wind_speed_mph * wind_speed_mph) / 0.3002 AS danger
    FROM region_sites JOIN forecast_latest_upsert USING (url)
), daily AS (
    SELECT region_id, target_date, count(*) AS hours,
        max(CASE WHEN danger < 0 THEN 0 WHEN danger > 100 THEN 100 ELSE danger END) AS fosberg_index
    FROM hourly
    GROUP BY ALL
)
SELECT date, cell_id, target_date, region_id, score, temp_max, wind_speed_max,
    0.04 * temp_max + 0.12 * wind_speed_max AS weather_risk, coalesce(hours, 0) AS forecast_hours, fosberg_index
FROM predict_next_day LEFT JOIN daily USING (region_id, target_date)
