-- One row per sale and element of its list of customer documents.
SELECT s.oid AS sale_oid, row_number() OVER (PARTITION BY s.oid ORDER BY c.oid)::INTEGER AS position, customer_id,
       c.oid AS customer_oid, city, age
FROM sale_docs s JOIN customer_docs c ON s.customer_id IS NOT DISTINCT FROM c.id
