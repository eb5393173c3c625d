-- uses: run_hotspots=hotspots_clean, predict_next_day, neighbor_edges
WITH known AS (
    SELECT date, cell_id, count(*) AS hotspots,
        1.5::double * count(*) + 0.08 * avg(frp) + 0.02 * max(frp) + 0.01 * avg(bright_ti4)
            + 0.5 * count(*) FILTER (confidence IN ('h', 'high'))
            + 0.25 * count(*) FILTER (confidence IN ('n', 'nominal', 'h', 'high')) AS points
    FROM placed_hotspots
    WHERE landed_at <= date::date + INTERVAL 30 HOURS
    GROUP BY date, cell_id
), around AS (
    SELECT date, neighbor_cell_id AS cell_id, count(*) AS neighbors
    FROM known JOIN neighbor_edges USING (cell_id)
    GROUP BY ALL
), known_hours AS (
    SELECT *
    FROM region_sites JOIN forecast_hourly USING (url), target_dates
    WHERE start_utc IS NOT NULL AND fetched_at <= date::date + INTERVAL 30 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY region_id, date, start_utc ORDER BY fetched_at DESC, fetch_id DESC, period_index DESC) = 1
), known_weather AS (
    SELECT region_id, date, 0.04 * coalesce(max(temperature), 0) + 0.12 * coalesce(max(wind_speed_mph), 0) AS weather
    FROM known_hours
    WHERE start_time[:10] = target_date
    GROUP BY ALL
)
SELECT date, cell_id, target_date, coalesce(hotspots, 0) AS known_hotspot_count,
    coalesce(neighbors, 0) AS known_burning_neighbors,
    points + 1.5 * known_burning_neighbors + coalesce(weather, 0) AS known_score,
    coalesce(round(known_score, 6) >= 15, false)::int AS known_label, score AS final_score
FROM predict_next_day
LEFT JOIN known USING (date, cell_id)
LEFT JOIN around USING (date, cell_id)
LEFT JOIN known_weather USING (region_id, date)
