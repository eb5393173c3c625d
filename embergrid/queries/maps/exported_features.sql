-- uses: predict_next_day
SELECT replace(date, '-', '')::bigint AS map_id, score,
    predicted_fire_next_day::double AS predicted_fire_next_day, max_frp
FROM predict_next_day
