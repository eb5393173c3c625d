-- uses: weather_site_daily
SELECT * FROM weather_site_daily
