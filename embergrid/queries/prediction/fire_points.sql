-- Each active cell with its burning neighbours and the points that fire alone gives it.
-- uses: daily_features, burning_neighbors
SELECT d.*, coalesce(b.burning_neighbors, 0) AS burning_neighbors,
    1.5::double * coalesce(b.burning_neighbors, 0) + 1.5 * hotspot_count + 0.08 * avg_frp + 0.02 * max_frp
        + 0.01 * avg_brightness + 0.5 * high_conf_count + 0.25 * nominal_or_high_count AS points
FROM daily_features d LEFT JOIN burning_neighbors b USING (date, cell_id)
