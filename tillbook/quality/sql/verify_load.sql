-- Count both collections and pass only if each has documents.
SELECT *, min(doc_count) OVER () > 0 AS load_ok
FROM (SELECT 'sales' AS collection, count(*) AS doc_count FROM sale_docs
      UNION ALL SELECT 'customers', count(*) FROM customer_docs)
