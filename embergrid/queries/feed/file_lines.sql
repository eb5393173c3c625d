-- Each file that is read, with the unquoted fields of its lines and the tidied names of its header.
WITH split AS (
    SELECT file_id, file_name, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: regexp_matches(line, '[^\t-\r\x85\pZ]')),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda v: CASE WHEN regexp_full_match(v, '"([^"]|"")*"') THEN replace(v[2:-2], '""', '"') ELSE v END)
    ) AS lines
    FROM hotspot_files
    WHERE file_name LIKE '%.txt' OR file_name LIKE '%.csv'
)
SELECT *,
    list_transform(lines[1], lambda s: lower(regexp_replace(s, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))) AS header
FROM split
