-- uses: map_features_load
WITH usable AS (
    SELECT * FROM map_features_load
    WHERE try_cast(target_date AS date)::varchar = target_date AND length(target_date) = 10
        AND round(max_lon - min_lon, 6) = 0.25 AND round(max_lat - min_lat, 6) = 0.25
), in_columns AS (
    SELECT *, least(max_lon, x / 4 - 124.75) - greatest(min_lon, x / 4 - 125) AS width
    FROM usable, range(236) AS columns(x)
    WHERE width > 0
), shares AS (
    SELECT *, width * (least(max_lat, y / 4 + 24.25) - greatest(min_lat, y / 4 + 24)) / 0.0625 AS share
    FROM in_columns, range(104) AS rows(y)
    WHERE share >= 1e-9
)
SELECT target_date[:7] AS month, x * 104 + y AS cell_id, count(DISTINCT map_id) AS maps, sum(share) AS weight,
    sum(share * score) / sum(share) AS avg_score, max(score) AS max_score,
    sum(share * (predicted_label = '1')::int) / sum(share) AS predicted_share
FROM shares
GROUP BY 1, 2
