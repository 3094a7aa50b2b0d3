-- The three reports of the validating job.
WITH sold AS (
    SELECT *, quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(27, 12)) AS amount
    FROM csv_sales
    WHERE product IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND price > 0
)
SELECT 'product' AS report, product AS name, count(id) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price, sum(amount) AS revenue
FROM sold GROUP BY product
UNION ALL
SELECT 'city', city, count(s.id), NULL, NULL, sum(amount)
FROM sold s JOIN csv_customers c ON s.customer_id = c.id
WHERE city IS NOT NULL AND age > 0 AND age < 120
GROUP BY city
UNION ALL
(SELECT 'customer', customer_id, count(id), NULL, NULL, sum(amount)
 FROM sold GROUP BY customer_id ORDER BY sum(amount) DESC, customer_id LIMIT 10)
