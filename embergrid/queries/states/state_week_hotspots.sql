-- uses: point_states
SELECT date_trunc('week', timestamp)::date AS week_start, coalesce(state, '(none)') AS state,
    count(*) AS hotspot_count, count(DISTINCT date) AS active_days, sum(frp) AS total_frp, max(frp) AS max_frp
FROM hotspots_clean LEFT JOIN point_states USING (longitude, latitude)
GROUP BY ALL
