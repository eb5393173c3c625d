SELECT 0 AS region_id, '' AS date, 0::double AS temp_mean, 0::double AS temp_max,
    0::double AS wind_speed_mean, 0::double AS wind_speed_max, 0::double AS wind_dir_mean
WHERE false
