-- uses: daily_features
SELECT a.date, cell_id, a.hotspot_count,
    (sum(b.hotspot_count) FILTER (a.date::date - b.date::date < 7))::bigint AS hotspots_7d,
    count(*) FILTER (a.date::date - b.date::date < 7) AS active_days_7d,
    max(b.max_frp) FILTER (a.date::date - b.date::date < 7) AS max_frp_7d,
    (a.date::date - max(b.date::date) FILTER (b.date < a.date))::int AS days_since_active,
    a.hotspot_count - arg_max(b.hotspot_count, b.date) FILTER (b.date < a.date) AS count_change
FROM daily_features a JOIN daily_features b USING (cell_id)
WHERE b.date <= a.date
GROUP BY a.date, cell_id, a.hotspot_count
