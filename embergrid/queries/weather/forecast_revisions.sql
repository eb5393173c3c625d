-- uses: forecast_latest_upsert
SELECT floor((epoch_us(start_utc) - epoch_us(h.fetched_at)) / 864e8)::int AS lead_days, count(*) AS pairs,
    avg(abs(h.temperature - l.temperature)) AS temp_mean_change,
    max(abs(h.temperature - l.temperature)) AS temp_max_change,
    avg(abs(h.wind_speed_mph - l.wind_speed_mph)) AS wind_mean_change,
    max(abs(h.wind_speed_mph - l.wind_speed_mph)) AS wind_max_change
FROM forecast_hourly h JOIN forecast_latest_upsert l USING (url, start_utc)
WHERE l.fetched_at > h.fetched_at
GROUP BY ALL
