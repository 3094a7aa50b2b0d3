-- Each document's statistics, the lines and words that are its source's boilerplate, and the verdict.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, content, line, len(words) AS n_words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT doc_id, source, md5(whole) AS content, unnest(string_split(whole, chr(10))) AS line FROM texts)
    )
    WHERE len(words) > 0
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_duplicates,
           count(*) FILTER (frequent) AS n_frequent, sum(n_words) FILTER (frequent) AS n_frequent_words
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) > 4 AS frequent
        FROM lines
    )
    GROUP BY doc_id
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeated
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_duplicates, 0) AS n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(n_frequent_words, 0) <= 50 * n_words AS kept,
       coalesce(n_frequent, 0) AS n_removed_lines,
       coalesce(n_frequent_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
