-- Revenue and distinct buyers for every combination of product, city and month, with all subtotals.
SELECT grouping(product) = 0 AS by_product, grouping(city) = 0 AS by_city, grouping(month) = 0 AS by_month,
       product, city, month, count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM dated_sales s LEFT JOIN latest_customers c ON s.customer_id = c.id
GROUP BY CUBE (product, city, month)
HAVING count(*) > 0
