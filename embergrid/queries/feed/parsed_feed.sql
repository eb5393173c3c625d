-- Each raw row with its typed fields as `typed`, and the first reason to drop it.
-- uses: raw_feed
WITH trimmed AS (
    SELECT *, list_transform(
        [latitude, longitude, frp, bright_ti4, bright_ti5, scan, track, acq_date, acq_time, confidence],
        lambda s: regexp_replace(s, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS f
    FROM raw_feed
), pieces AS (
    SELECT *,
        list_transform(f[1:7], lambda s: CASE
            WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(s AS double))
            THEN try_cast(s AS double) END) AS n,
        CASE WHEN regexp_full_match(f[8], '\d{4}-\d\d?-\d\d?') AND f[8] NOT LIKE '0000%'
            THEN try_cast(f[8] AS date) END AS day,
        CASE WHEN contains(f[9], ':') THEN string_split(f[9], ':')[1:2] END AS halves,
        regexp_replace(split_part(f[9], '.', 1), '\D', '', 'g') AS digits
    FROM trimmed
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(halves[1], '\d{0,2}') AND regexp_full_match(halves[2], '\d{0,2}')
            THEN ('0' || halves[1])::int * 100 + ('0' || halves[2])::int
        WHEN halves IS NULL AND length(digits) BETWEEN 1 AND 4 THEN digits::int END AS hhmm
    FROM pieces
)
SELECT * EXCLUDE (f, n, day, halves, digits, hhmm),
    {
        'latitude': n[1], 'longitude': n[2], 'timestamp': day + to_minutes(hhmm // 100 * 60 + hhmm % 100),
        'date': day::varchar, 'frp': coalesce(n[3], 0), 'bright_ti4': coalesce(n[4], 0), 'bright_ti5': n[5],
        'scan': n[6], 'track': n[7], 'confidence': coalesce(nullif(lower(f[10]), ''), 'nan')
    } AS typed,
    n[3] IS NULL AS lacks_frp,
    CASE
        WHEN n[1] IS NULL OR n[2] IS NULL THEN 'bad_position'
        WHEN day IS NULL THEN 'bad_date'
        WHEN hhmm IS NULL OR hhmm >= 2400 OR hhmm % 100 >= 60 THEN 'bad_time'
        WHEN n[2] NOT BETWEEN -125 AND -66 OR n[1] NOT BETWEEN 24 AND 50 THEN 'outside_box'
    END AS reason
FROM timed
