-- Transactions and revenue per city, over the valid sales and customers.
SELECT city, count(s.id) AS total_transactions, sum(amount)::DOUBLE AS city_revenue
FROM valid_sales s JOIN valid_customers c ON s.customer_id = c.id
GROUP BY city
