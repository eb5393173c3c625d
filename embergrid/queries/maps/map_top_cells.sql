-- uses: map_features_load
SELECT map_id, (row_number() OVER (PARTITION BY map_id ORDER BY score DESC, cell_id, feature_index))::int AS position,
    cell_id, score, current_hotspot_count, burning_neighbors, avg_frp, max_frp, avg_brightness, predicted_fire_next_day
FROM map_features_load
QUALIFY position <= 15
