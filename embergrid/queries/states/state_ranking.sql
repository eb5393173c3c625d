WITH sheets AS (
    SELECT * REPLACE (
        IF(isnan(severity_score), NULL, severity_score) AS severity_score,
        IF(isnan(avg_temp), NULL, avg_temp) AS avg_temp,
        IF(isnan(avg_wind_speed), NULL, avg_wind_speed) AS avg_wind_speed,
        IF(isnan(avg_humidity), NULL, avg_humidity) AS avg_humidity),
        list_position(['Low', 'Moderate', 'High', 'Critical'], severity_class) AS class_rank
    FROM state_severity
)
SELECT week_start, state, severity_score, IF(class_rank IS NULL, NULL, severity_class) AS severity_class, class_rank,
    (rank() OVER (PARTITION BY week_start ORDER BY severity_score DESC NULLS LAST))::int AS score_rank,
    hotspot_count, avg_temp, avg_wind_speed, avg_humidity
FROM sheets
