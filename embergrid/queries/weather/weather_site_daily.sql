-- uses: forecast_latest_upsert
SELECT url, date, count(*) AS hours, avg(temperature) AS temp_mean, max(temperature) AS temp_max,
    avg(wind_speed_mph) AS wind_speed_mean, max(wind_speed_mph) AS wind_speed_max,
    avg(wind_dir_deg) AS wind_dir_mean, avg(humidity) AS humidity_mean
FROM forecast_latest_upsert
GROUP BY ALL
