-- The city report over all sales and customers.
SELECT city, count(*) AS total_transactions, sum(amount)::DOUBLE AS city_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM priced_sales s JOIN customer_docs c ON s.customer_id = c.id
GROUP BY city
