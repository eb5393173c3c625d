-- uses: prediction_outcomes
WITH cases AS (
    SELECT date, region_id, predicted_fire_next_day AS predicted, actual_fire_next_day AS actual
    FROM prediction_outcomes
    UNION ALL
    SELECT t.date, region_id, NULL, 1
    FROM target_dates t JOIN daily_features later ON later.date = target_date
    WHERE NOT EXISTS (SELECT 1 FROM daily_features d WHERE d.date = t.date AND d.cell_id = later.cell_id)
)
SELECT date, region_id,
    count(*) FILTER (predicted = 1 AND actual = 1) AS true_pos,
    count(*) FILTER (predicted = 1 AND actual = 0) AS false_pos,
    count(*) FILTER (predicted = 0 AND actual = 1) AS false_neg,
    count(*) FILTER (predicted = 0 AND actual = 0) AS true_neg,
    count(*) FILTER (predicted IS NULL) AS unscored_fires,
    true_pos / nullif(true_pos + false_pos, 0) AS precision,
    true_pos / nullif(true_pos + false_neg + unscored_fires, 0) AS recall
FROM cases
GROUP BY date, region_id
