-- Export both collections as JSON array files.
SELECT 'sales' AS collection, oid, id, product, quantity, CASE WHEN isfinite(price) THEN price END AS price, date,
       customer_id
FROM sale_docs
UNION ALL BY NAME
SELECT 'customers' AS collection, oid, id, name, email, city, age FROM customer_docs
