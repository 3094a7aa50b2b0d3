-- The top-level keys of each document; of a repeated key, the last.
SELECT d.file_id, d.collection, d.position, e.key, e.value, e.type
FROM file_documents d, json_each(d.document) e
QUALIFY row_number() OVER (PARTITION BY d.file_id, d.collection, d.position, e.key ORDER BY e.id DESC) = 1
