-- uses: grid_settings=fine_grid_settings, predict_next_day
SELECT * FROM predict_next_day
