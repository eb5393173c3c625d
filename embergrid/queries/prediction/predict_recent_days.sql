-- uses: run_hotspots=recent_hotspots, predict_next_day
SELECT * FROM predict_next_day
