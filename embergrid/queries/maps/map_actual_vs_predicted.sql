-- uses: map_features_load
SELECT map_id, count(*) AS cells, sum(predicted_fire_next_day) AS predicted_cells,
    sum(actual_fire_next_day)::bigint AS actual_cells,
    count(*) FILTER (predicted_fire_next_day = 1 AND actual_fire_next_day = 1) AS both_cells
FROM map_features_load
GROUP BY ALL
HAVING count(actual_fire_next_day) > 0
