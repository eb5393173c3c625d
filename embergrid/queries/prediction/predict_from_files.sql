-- uses: raw_feed=file_rows, weather_region_daily=no_weather, predict_next_day
SELECT * FROM predict_next_day
