-- uses: raw_feed=file_rows, parsed_feed
SELECT file_name, typed.latitude, typed.longitude, typed.timestamp, typed.date, typed.frp, typed.bright_ti4,
    typed.confidence,
    least(floor((typed.longitude + 125) * 4), 235)::bigint * 104 + least(floor((typed.latitude - 24) * 4), 103)::bigint
        AS cell_id,
    cell_id * 3 // 24544 + 1 AS region_id
FROM parsed_feed
WHERE reason IS NULL
