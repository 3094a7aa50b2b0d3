-- The sales and customers of the JSON files, typed leniently: numbers also from text, and any value as text.
SELECT collection,
       max(text) FILTER (key = 'id') AS id,
       max(text) FILTER (known AND key = 'product') AS product,
       max(number) FILTER (known AND key = 'quantity') AS quantity,
       max(number) FILTER (known AND key = 'price') AS price,
       max(text) FILTER (known AND key = 'date') AS date,
       max(text) FILTER (known AND key = 'customer_id') AS customer_id,
       max(text) FILTER (known AND key = 'name') AS name,
       max(text) FILTER (known AND key = 'email') AS email,
       max(text) FILTER (known AND key = 'city') AS city,
       max(number) FILTER (known AND key = 'age') AS age,
       coalesce(string_agg(key, ',' ORDER BY key) FILTER (NOT known AND key <> '_id' AND text IS NOT NULL), '')
           AS extra_fields
FROM (SELECT *, value ->> '$' AS text,
             CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                       AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
             if(collection = 'sales', key IN ('id', 'product', 'quantity', 'price', 'date', 'customer_id'),
                key IN ('id', 'name', 'email', 'city', 'age')) AS known
      FROM file_documents LEFT JOIN document_entries USING (file_id, collection, position)
      WHERE file_id IS NOT NULL AND collection IN ('sales', 'customers'))
GROUP BY file_id, collection, position
