-- Quality measures and verdicts, with every rule applied to every text.
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS item, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT item, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
    FROM texts
), repeats AS (
    SELECT item, count(DISTINCT word) AS repeated
    FROM (
        SELECT item, unnest(range(start, start + 8)) AS word
        FROM (SELECT item, start FROM windows QUALIFY count(*) OVER (PARTITION BY item, passage) > 1)
    )
    GROUP BY item
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) <= 25 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 30 * word_chars
           AND 100 * len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) >= 70 * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (item)
