-- uses: daily_features, target_dates
WITH continued AS (
    SELECT cell_id, target_date AS date, true AS continues FROM daily_features JOIN target_dates USING (date)
), days AS (
    SELECT *, max(date) FILTER (continues IS NULL) OVER (PARTITION BY cell_id ORDER BY date) AS start_date
    FROM daily_features LEFT JOIN continued USING (cell_id, date)
)
SELECT cell_id, start_date, max(date) AS end_date, count(*) AS active_days, sum(hotspot_count)::bigint AS hotspot_count,
    first(date ORDER BY hotspot_count DESC, date) AS peak_date,
    max(date) = (SELECT max(date) FROM daily_features) AS ongoing
FROM days
GROUP BY cell_id, start_date
