-- The unrounded product report over the valid sales.
SELECT product, count(id) AS total_sales, sum(quantity)::BIGINT AS total_quantity, avg(exact_price) AS avg_price,
       sum(amount)::DOUBLE AS total_revenue
FROM valid_sales
GROUP BY product
