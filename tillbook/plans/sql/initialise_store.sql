-- Start a store from the JSON files or the default documents, and tell what each collection received.
WITH offered AS (
    SELECT * FROM typed_documents
    WHERE collection IN ('sales', 'customers')
    QUALIFY file_id IS NOT NULL OR count(file_id) OVER (PARTITION BY collection) = 0
), loaded AS (
    SELECT collection, CASE WHEN count(file_id) > 0 THEN 'files' ELSE 'default' END AS source, count(*) AS offered,
           CASE collection WHEN 'customers' THEN count(DISTINCT [email]) ELSE count(*) END AS admitted
    FROM offered GROUP BY collection
), skipped AS (
    SELECT collection, count(file_id) AS files FROM parsed_files
    WHERE state <> 'ok' AND collection IN ('sales', 'customers') GROUP BY collection
)
SELECT collection, coalesce(source, 'none') AS source, coalesce(files, 0) AS skipped_files,
       coalesce(admitted, 0) AS stored_count, coalesce(loaded.offered - admitted, 0) AS rejected_count,
       (SELECT count(*) = 2 FROM loaded) AS load_ok
FROM (SELECT unnest(['sales', 'customers', 'product_analysis', 'city_analysis']) AS collection)
LEFT JOIN loaded USING (collection) LEFT JOIN skipped USING (collection)
