-- Groups of near copies, from comparing every two texts that share a shingle.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT text, row_number() OVER () AS item, min(doc_id) AS lowest,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
    GROUP BY text
), shingles AS MATERIALIZED (
    SELECT DISTINCT item,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT item, count(*) AS size FROM shingles GROUP BY item
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.item AS a, other.item AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes one ON one.item = a
    JOIN sizes other ON other.item = b
    WHERE 100 * shared >= 75 * (one.size + other.size - shared)
), reach AS (
    SELECT item, lowest FROM texts JOIN sizes USING (item)
    UNION
    SELECT b, lowest FROM reach JOIN links ON item = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM documents
LEFT JOIN texts USING (text)
LEFT JOIN sizes USING (item)
LEFT JOIN (SELECT item, min(lowest) AS component FROM reach GROUP BY item) USING (item)
