WITH documents AS (
    SELECT fetch_id, url, fetched_at, try_cast(body AS json) -> '$.properties.periods[*]' AS periods
    FROM forecast_responses
    WHERE http_status = 200
), periods AS (
    SELECT * EXCLUDE (periods), unnest(periods) AS p, unnest(range(len(periods)))::int AS period_index FROM documents
), fields AS (
    SELECT *, p ->> 'startTime' AS start_time,
        list_transform(
            [p ->> 'temperature', p ->> '$.relativeHumidity.value', p ->> 'windDirection'],
            lambda s: regexp_replace(s, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS trimmed,
        list_transform(trimmed, lambda s: CASE
            WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(s AS double))
            THEN try_cast(s AS double) END) AS numbers
    FROM periods
)
SELECT fetch_id, period_index, url, fetched_at, start_time,
    CASE WHEN regexp_full_match(
        start_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        THEN make_timestamp(epoch_us(try_cast(start_time AS timestamptz))) END AS start_utc,
    numbers[1] AS temperature, numbers[2] AS humidity,
    list_avg(regexp_extract_all(p ->> 'windSpeed', '\d+(\.\d+)?')::double[]) AS wind_speed_mph,
    22.5::double * (list_position(
        string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '),
        upper(trimmed[3])) - 1) AS wind_dir_deg
FROM fields
