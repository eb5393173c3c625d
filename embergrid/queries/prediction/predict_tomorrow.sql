-- uses: target_dates=tomorrow, predict_next_day
SELECT * FROM predict_next_day
