WITH documents AS (
    SELECT map_id, try_cast(content AS json) -> '$.features[*]' AS features FROM map_files
), features AS (
    SELECT map_id, unnest(range(len(features)))::int AS feature_index, unnest(features) -> 'properties' AS p
    FROM documents
), numbers AS (
    SELECT *,
        list_transform(
            json_extract_string(coalesce(p, '{}'), [
                'cell_id', 'region_id', 'actual_fire_next_day', 'current_hotspot_count', 'burning_neighbors', 'avg_frp',
                'max_frp', 'avg_brightness', 'high_conf_count', 'score', 'predicted_fire_next_day',
                'min_lon', 'min_lat', 'max_lon', 'max_lat']),
            lambda s: regexp_replace(s, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS trimmed,
        list_transform(trimmed, lambda s: CASE
            WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(s AS double))
            THEN try_cast(s AS double) END) AS n,
        list_transform(n, lambda v: CASE WHEN v = floor(v) THEN try_cast(v AS bigint) END) AS whole,
        list_transform(n, lambda v: coalesce(v, 0)) AS z
    FROM features
)
SELECT map_id, feature_index, p ->> 'date' AS date, p ->> 'target_date' AS target_date,
    whole[1] AS cell_id, whole[2] AS region_id, z[4] AS current_hotspot_count, z[5] AS burning_neighbors,
    z[6] AS avg_frp, z[7] AS max_frp, z[8] AS avg_brightness, z[9] AS high_conf_count, z[10] AS score,
    z[11] AS predicted_fire_next_day, z[12] AS min_lon, z[13] AS min_lat, z[14] AS max_lon, z[15] AS max_lat,
    whole[3] AS actual_fire_next_day, trunc(z[11])::hugeint::varchar AS predicted_label
FROM numbers
