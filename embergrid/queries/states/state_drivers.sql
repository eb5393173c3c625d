-- uses: state_detail
SELECT week_start, state, unnest(['Hotspots', 'Avg Temp', 'Avg Wind', 'Avg Humidity']) AS factor,
    unnest([hotspot_count::double, avg_temp, avg_wind_speed, avg_humidity]) AS value, severity_score, severity_class
FROM state_detail
