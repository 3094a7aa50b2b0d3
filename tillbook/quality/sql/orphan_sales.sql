-- Sales, products and revenue of each customer id that no customer has.
SELECT customer_id, count(*) AS sale_count, count(DISTINCT product) AS product_count, sum(amount)::DOUBLE AS revenue
FROM priced_sales s ANTI JOIN customer_docs c ON s.customer_id = c.id
GROUP BY customer_id
