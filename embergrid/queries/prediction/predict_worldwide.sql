-- uses: run_hotspots=worldwide_hotspots, weather_region_daily=no_weather, predict_next_day
SELECT * FROM predict_next_day
