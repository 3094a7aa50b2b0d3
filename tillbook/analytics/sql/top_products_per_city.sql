-- The five best products by revenue in each city.
SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, product)::INTEGER AS position, product,
       count(*) AS sale_count, sum(amount)::DOUBLE AS revenue,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY city) AS city_share
FROM valid_sales s JOIN latest_customers c ON s.customer_id = c.id
WHERE city IS NOT NULL
GROUP BY city, product
QUALIFY position <= 5
