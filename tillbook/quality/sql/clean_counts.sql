-- How many sales and customers go into validation and how many come out.
SELECT 'sales' AS collection, (SELECT count(*) FROM sale_docs) AS input_count, count(*) AS valid_count,
       count(id) AS reported_count
FROM valid_sales
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customer_docs), count(*), count(id) FROM valid_customers
