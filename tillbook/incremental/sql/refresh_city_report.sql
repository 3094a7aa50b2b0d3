-- The stored city report after a refresh for new sales and for customers who joined or moved.
WITH homes AS (
    SELECT id, city FROM merged_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, oid DESC) = 1
)
SELECT city, count(*) AS total_transactions, sum(amount)::DOUBLE AS city_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM merged_sales s JOIN homes h ON s.customer_id = h.id
GROUP BY city
