-- What each stored table and report holds once the customers who asked for it are erased, and what it lost.
WITH asked AS (SELECT customer_id FROM erasure_requests),
sold AS (SELECT *, NOT coalesce(customer_id IN (FROM asked), false) AS stays FROM priced_sales),
paired AS (SELECT s.*, city FROM sold s JOIN customer_docs c ON s.customer_id = c.id),
owners AS (
    SELECT 'sale_docs' AS dataset, customer_id FROM sale_docs
    UNION ALL SELECT 'customer_docs', id FROM customer_docs
    UNION ALL SELECT 'sale_inbox', customer_id FROM sale_inbox
    UNION ALL SELECT 'customer_inbox', id FROM customer_inbox
    UNION ALL SELECT 'joined', customer_id FROM paired
)
SELECT d.dataset, NULL AS name, count(o.dataset) - count(*) FILTER (customer_id IN (FROM asked)) AS row_count,
       count(*) FILTER (customer_id IN (FROM asked)) AS erased_count,
       NULL AS total_quantity, NULL AS avg_price, NULL AS revenue, NULL AS unique_customers
FROM (SELECT unnest(['sale_docs', 'customer_docs', 'sale_inbox', 'customer_inbox', 'joined']) AS dataset) d
LEFT JOIN owners o ON d.dataset = o.dataset
GROUP BY d.dataset
UNION ALL
SELECT dataset, name, count(*) FILTER (stays), count(*) FILTER (NOT stays),
       sum(quantity) FILTER (stays AND dataset = 'product')::BIGINT,
       avg(exact_price) FILTER (stays AND dataset = 'product'),
       sum(amount) FILTER (stays)::DOUBLE,
       CASE WHEN dataset = 'city' THEN count(DISTINCT customer_id) FILTER (stays) END
FROM (SELECT 'product' AS dataset, product AS name, * FROM sold
      UNION ALL SELECT 'customer', customer_id, * FROM sold
      UNION ALL SELECT 'city', city, * EXCLUDE (city) FROM paired)
GROUP BY dataset, name
HAVING bool_or(stays)
