-- The rank sum form of the area under the curve.
-- uses: prediction_outcomes
WITH scopes AS (
    SELECT unnest([region_id, 0]) AS region_id, round(score, 6) AS score, actual_fire_next_day = 1 AS burned
    FROM prediction_outcomes
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY region_id ORDER BY score)
        + (count(*) OVER (PARTITION BY region_id, score) - 1) / 2 AS mid_rank
    FROM scopes
)
SELECT region_id, count(*) FILTER (burned) AS positives, count(*) FILTER (NOT burned) AS negatives,
    (sum(mid_rank) FILTER (burned) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY region_id
