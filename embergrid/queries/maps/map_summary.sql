-- uses: map_features_load
SELECT map_id, selection, min(score) AS range_min, max(score) AS range_max, count(*) FILTER (shown) AS cells_shown,
    avg(score) FILTER (shown) AS avg_score, max(score) FILTER (shown) AS max_score,
    coalesce(sum(predicted_fire_next_day) FILTER (shown), 0) AS predicted_cells, max(max_frp) FILTER (shown) AS max_frp
FROM (SELECT *, unnest(['all', 'alert']) AS selection, unnest([true, score >= 15]) AS shown FROM map_features_load)
GROUP BY ALL
