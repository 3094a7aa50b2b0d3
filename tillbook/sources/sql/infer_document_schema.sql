-- The fields and types that occur in each collection's JSON files, and where types conflict.
WITH named AS (
    SELECT collection, key AS field,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                WHEN type <> 'NULL' THEN 'double' END AS type
    FROM document_entries
    WHERE file_id IS NOT NULL
), sizes AS (
    SELECT collection, count(*) AS doc_count FROM file_documents WHERE file_id IS NOT NULL GROUP BY collection
)
SELECT collection, field, doc_count - count(*) AS missing_count, count(*) - count(type) AS null_count,
       count(type) AS value_count, coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS seen_types,
       CASE WHEN seen_types = '' THEN 'null'
            WHEN seen_types = 'double,long' THEN 'double'
            WHEN contains(seen_types, ',') THEN 'string'
            ELSE seen_types END AS inferred_type
FROM named JOIN sizes USING (collection)
GROUP BY collection, field, doc_count
