-- uses: daily_features, target_dates, cell_sites, forecast_latest_upsert
WITH drift AS (
    SELECT url, date AS target_date,
        avg(-wind_speed_mph * sin(radians(wind_dir_deg))) AS u, avg(-wind_speed_mph * cos(radians(wind_dir_deg))) AS v,
        sqrt(u * u + v * v) AS drift_mph,
        floor(round(degrees(atan2(u, v)) + 360, 6) / 45 + 0.5) % 8 AS octant
    FROM forecast_latest_upsert
    GROUP BY url, date
), headings(octant, heading, east, north) AS (
    VALUES (0, 'N', 0, 1), (1, 'NE', 1, 1), (2, 'E', 1, 0), (3, 'SE', 1, -1),
        (4, 'S', 0, -1), (5, 'SW', -1, -1), (6, 'W', -1, 0), (7, 'NW', -1, 1)
), pushed AS (
    SELECT date, cell_id, target_date, drift_mph, heading,
        CASE WHEN cell_id // n_rows + east BETWEEN 0 AND n_cols - 1
            AND cell_id % n_rows + north BETWEEN 0 AND n_rows - 1
            THEN cell_id + east * n_rows + north END AS downwind_cell_id
    FROM daily_features
    JOIN target_dates USING (date)
    JOIN cell_sites USING (cell_id)
    JOIN drift USING (url, target_date)
    JOIN headings USING (octant), grid_extent
    WHERE drift_mph >= 0.001
)
SELECT p.*, d.cell_id IS NOT NULL AS downwind_active
FROM pushed p LEFT JOIN daily_features d ON d.date = p.date AND d.cell_id = downwind_cell_id
