-- The product report over all sales.
SELECT product, count(*) AS total_sales, sum(quantity)::BIGINT AS total_quantity, avg(exact_price) AS avg_price,
       sum(amount)::DOUBLE AS total_revenue
FROM priced_sales
GROUP BY product
