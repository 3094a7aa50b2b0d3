-- Purchases and spend of every customer id, over the valid sales.
SELECT customer_id, count(id) AS purchase_count, sum(amount)::DOUBLE AS customer_total
FROM valid_sales
GROUP BY customer_id
