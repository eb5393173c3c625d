-- uses: predict_next_day
SELECT p.date, p.cell_id, target_date, p.region_id, score, predicted_fire_next_day,
    coalesce(hotspot_count, 0) AS next_hotspot_count, (hotspot_count IS NOT NULL)::int AS actual_fire_next_day
FROM predict_next_day p LEFT JOIN daily_features d ON d.cell_id = p.cell_id AND d.date = target_date
