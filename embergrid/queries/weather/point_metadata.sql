WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::json -> '$.properties' END AS point
    FROM point_lookups
    WHERE http_status = 200 AND isfinite(latitude) AND isfinite(longitude)
)
SELECT lookup_id, latitude, longitude, point ->> 'forecastHourly' AS forecast_hourly_url, point ->> 'gridId' AS grid_id,
    (point ->> 'gridX')::bigint AS grid_x, (point ->> 'gridY')::bigint AS grid_y
FROM documents
WHERE json_type(point, '$.forecastHourly') = 'VARCHAR' AND json_type(point, '$.gridId') = 'VARCHAR'
    AND json_type(point, '$.gridX') LIKE '%BIGINT' AND json_type(point, '$.gridY') LIKE '%BIGINT'
