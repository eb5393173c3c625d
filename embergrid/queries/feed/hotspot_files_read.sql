-- uses: file_rows
SELECT * EXCLUDE (file_id) FROM file_rows
