-- Each document's group of texts that are equal but for white space, and the longest of them, which stays.
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, squeezed, count(*) OVER (PARTITION BY squeezed) AS group_size,
           first(doc_id) OVER (PARTITION BY squeezed ORDER BY length(whole) DESC, doc_id) AS keep_id
    FROM (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS squeezed
        FROM documents
    )
)
