-- The rows of a valid class, numbered within their week.
-- uses: state_ranking
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY
        severity_score DESC, state, severity_class, hotspot_count, avg_temp, avg_wind_speed, avg_humidity))::int
        AS position,
    state, severity_score, severity_class, hotspot_count, avg_temp, avg_wind_speed, avg_humidity
FROM state_ranking
WHERE severity_class IS NOT NULL
