-- uses: prediction_outcomes
SELECT threshold::int AS threshold,
    count(*) FILTER (round(score, 6) >= threshold AND actual_fire_next_day = 1) AS true_pos,
    count(*) FILTER (round(score, 6) >= threshold AND actual_fire_next_day = 0) AS false_pos,
    count(*) FILTER (round(score, 6) < threshold AND actual_fire_next_day = 1) AS false_neg,
    count(*) FILTER (round(score, 6) < threshold AND actual_fire_next_day = 0) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision,
    true_pos / nullif(true_pos + false_neg, 0) AS recall,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM range(101) t(threshold) LEFT JOIN prediction_outcomes ON true
GROUP BY t.threshold
