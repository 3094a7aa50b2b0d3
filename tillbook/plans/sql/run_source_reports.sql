-- The three unvalidated reports of the leniently typed documents.
WITH sold AS (
    SELECT product, quantity, price, customer_id,
           quantity::VARCHAR::DECIMAL(19, 3) * price::VARCHAR::DECIMAL(28, 16) AS amount
    FROM outside_documents
    WHERE collection = 'sales'
)
SELECT 'product' AS report, product AS name, count(*) AS sale_count, sum(quantity) AS total_quantity,
       avg(price) AS avg_price, sum(amount)::DOUBLE AS revenue, NULL AS unique_customers
FROM sold GROUP BY product
UNION ALL SELECT 'customer', customer_id, count(*), NULL, NULL, sum(amount)::DOUBLE, NULL FROM sold GROUP BY customer_id
UNION ALL
SELECT 'city', city, count(*), NULL, NULL, sum(amount)::DOUBLE, count(DISTINCT s.customer_id)
FROM sold s JOIN outside_documents c ON c.collection = 'customers' AND s.customer_id = c.id
GROUP BY city
