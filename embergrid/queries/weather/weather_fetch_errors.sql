-- uses: point_metadata
WITH requests AS (
    SELECT 'lookup' AS kind, lookup_id AS request_id, http_status, latitude, longitude, NULL AS url, body,
        lookup_id IN (SELECT lookup_id FROM point_metadata) AS is_complete
    FROM point_lookups
    WHERE http_status IS DISTINCT FROM 404
    UNION ALL
    SELECT 'forecast', fetch_id, http_status, NULL, NULL, url, body, true FROM forecast_responses
)
SELECT * EXCLUDE (body, is_complete), CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN json_type(try_cast(body AS json)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN NOT is_complete THEN 'missing_field' END AS error
FROM requests
WHERE error IS NOT NULL
