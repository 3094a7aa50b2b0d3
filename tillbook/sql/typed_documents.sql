-- Each document with those of its collection's fields that have the right JSON type.
WITH typed AS (
    SELECT *,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(value AS DOUBLE))
                THEN TRY_CAST(value AS DOUBLE) END AS number,
           CASE WHEN number = trunc(number) THEN TRY_CAST(number AS INTEGER) END AS whole
    FROM document_entries
    WHERE key = 'id' OR (collection = 'sales') = (key IN ('product', 'quantity', 'price', 'date', 'customer_id'))
)
SELECT d.collection, d.file_id, d.position,
       max(text) FILTER (key = 'id') AS id,
       max(text) FILTER (key = 'product') AS product,
       max(whole) FILTER (key = 'quantity') AS quantity,
       max(number) FILTER (key = 'price') AS price,
       max(text) FILTER (key = 'date') AS date,
       max(text) FILTER (key = 'customer_id') AS customer_id,
       max(text) FILTER (key = 'name') AS name,
       max(text) FILTER (key = 'email') AS email,
       max(text) FILTER (key = 'city') AS city,
       max(whole) FILTER (key = 'age') AS age
FROM file_documents d
LEFT JOIN typed t ON d.file_id IS NOT DISTINCT FROM t.file_id AND d.collection = t.collection
     AND d.position = t.position
GROUP BY ALL
