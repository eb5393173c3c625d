SELECT study_id, count(*) AS cell_count, count(DISTINCT w) AS width_count, count(DISTINCT h) AS height_count,
    width_count = 1 AND height_count = 1 AND bool_and(isfinite(w) AND isfinite(h) AND w > 0 AND h > 0) AS is_regular,
    CASE WHEN is_regular THEN min(w) END AS cell_width,
    CASE WHEN is_regular THEN min(h) END AS cell_height,
    round_even((max(max_lon) - min(min_lon)) / cell_width, 0)::bigint AS n_cols,
    round_even((max(max_lat) - min(min_lat)) / cell_height, 0)::bigint AS n_rows
FROM (SELECT *, round(max_lon - min_lon, 10) AS w, round(max_lat - min_lat, 10) AS h FROM study_grids)
GROUP BY study_id
