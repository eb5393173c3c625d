-- uses: raw_feed=file_rows, file_lines, parsed_feed
WITH headed AS (
    SELECT f.file_id, f.file_name, l.file_id IS NOT NULL AS is_read, header,
        list_filter(['latitude', 'longitude', 'acq_date', 'acq_time'], lambda name: name NOT IN header) AS lacking
    FROM hotspot_files f LEFT JOIN file_lines l ON l.file_id = f.file_id
)
SELECT file_id, file_name,
    CASE WHEN NOT is_read THEN 'ignored' WHEN header IS NULL THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    lacking AS missing_columns,
    (SELECT count(*) FROM parsed_feed p WHERE p.file_id = h.file_id) AS data_rows,
    (SELECT count(*) FROM parsed_feed p WHERE p.file_id = h.file_id AND reason IS NULL) AS clean_rows
FROM headed h
