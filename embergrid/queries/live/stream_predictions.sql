-- uses: grid_extent=national_extent, fire_points
SELECT date, cell_id, (date::date + 1)::varchar AS target_date, region_id, hotspot_count AS current_hotspot_count,
    burning_neighbors, points AS score, (round(points, 6) >= 15)::int AS predicted_fire_next_day
FROM fire_points
