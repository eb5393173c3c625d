-- The data lines of the files, with their file's id.
-- uses: file_lines
SELECT file_id, file_name,
    nullif(line[list_position(header, 'latitude')], '') AS latitude,
    nullif(line[list_position(header, 'longitude')], '') AS longitude,
    nullif(line[list_position(header, 'acq_date')], '') AS acq_date,
    nullif(line[list_position(header, 'acq_time')], '') AS acq_time,
    nullif(line[list_position(header, 'bright_ti4')], '') AS bright_ti4,
    nullif(line[list_position(header, 'bright_ti5')], '') AS bright_ti5,
    nullif(line[list_position(header, 'frp')], '') AS frp,
    nullif(line[list_position(header, 'scan')], '') AS scan,
    nullif(line[list_position(header, 'track')], '') AS track,
    nullif(line[list_position(header, 'confidence')], '') AS confidence
FROM (SELECT file_id, file_name, header, unnest(lines[2:]) AS line FROM file_lines)
