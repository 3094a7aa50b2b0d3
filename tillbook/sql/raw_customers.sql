-- The customer report over all sales.
SELECT customer_id, count(*) AS purchase_count, sum(amount)::DOUBLE AS customer_total
FROM priced_sales
GROUP BY customer_id
